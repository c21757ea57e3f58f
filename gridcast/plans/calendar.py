"""The study calendar: January 2025 trains, February 2025 is production.

All ranges are half-open ``[start, end)`` on zone-less wall-clock time.
"""

STUDY_START = "2025-01-01"
STUDY_END = "2025-03-01"
JANUARY = ("2025-01-01", "2025-02-01")
FEBRUARY = ("2025-02-01", "2025-03-01")

# Model fitting: burn-in week dropped, then train / validation / test.
TRAIN = ("2025-01-08", "2025-01-21")
VALIDATION = ("2025-01-21", "2025-01-26")
TEST = ("2025-01-26", "2025-02-01")
# The labelled split of the January grid keeps the burn-in week inside train.
SPLIT_BOUNDS = [("train", "2025-01-01", "2025-01-21"),
                ("validation", "2025-01-21", "2025-01-26"),
                ("test", "2025-01-26", "2025-02-01")]

# Production monitoring: the test week is the error baseline.
MONITOR_BASELINE = TEST
PRODUCTION = FEBRUARY
PRODUCTION_START = FEBRUARY[0]

# Retraining in February: recent-only window before the cutoff, holdout after it.
RETRAIN_CUTOFF = "2025-02-16"
RETRAIN_TRAIN_DAYS = 15
RETRAIN_HOLDOUT_DAYS = 5
CHALLENGER_TRAIN = ("2025-02-01", "2025-02-16")
HOLDOUT = ("2025-02-16", "2025-02-21")

# Retraining in January: all days after the burn-in week, then three days of holdout.
EXPANDING_TRAIN = ("2025-01-08", "2025-01-26")
EXPANDING_HOLDOUT = ("2025-01-26", "2025-01-29")

# Exploration.
SPECIAL_DAY = "2025-01-19"
ORDINARY_DAY = "2025-01-12"
AS_OF_MOMENT = "2025-02-14 18:00:00"
