"""Wi-Fi indoor positioning on Spark: predict the shop a phone is in from its Wi-Fi scan and GPS fix."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
