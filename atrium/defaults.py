"""Default parameters shared by the jobs."""

# Visits before TRAIN_FROM are history, visits from HOLDOUT_FROM onward are the holdout set,
# and the week in between is the training set.
TRAIN_FROM = "2017-08-18"
HOLDOUT_FROM = "2017-08-25"

# Delivered visits from this date onward are held out to evaluate a refreshed radio map.
TEST_REFRESH_FROM = "2017-09-05"

# A mall has drifted when more than this fraction of its delivered visits have a new strongest access point.
DRIFT_THRESHOLD = 0.2

# Number of nearest shops used as negative examples for each visit.
NUM_NEIGHBOURS = 229

# Minimum number of readings in a mall for an access point to become a fingerprint feature there.
MIN_READINGS = 20

# Fraction of visits used for fitting in a random split, and the seed for that split.
FIT_FRACTION = 0.2
SPLIT_SEED = 12

# Minimum multiplier applied to the access-point code in a feature cross.
FEATURE_CROSS_BASE = 10000

# Sentinel values for "not connected" and for an empty slot in the top-k access points.
NOT_CONNECTED = ""
NO_ACCESS_POINT = "UK"
PLACEHOLDER_BSSIDS = (NOT_CONNECTED, NO_ACCESS_POINT)

# RSSI imputed in model inputs for an access point that is missing from the scan.
MISSING_RSSI = -999
