"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains ``shops``, ``visits`` and ``requests``, plus ``shop_lines``, ``visit_lines`` and
``request_lines`` for the delivery queries, each as ``<name>.parquet`` or ``<name>.csv``. Queries that
write output also accept an ``output_dir``, which defaults to a new scratch directory.
"""
