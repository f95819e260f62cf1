"""Default dates, model versions and hyperparameter search budget for the predefined queries."""

from datetime import date, datetime, timedelta

from txnrisk.ml.training import TreeSettings
from txnrisk.ml.tuning import Search

START_DATE = date(2024, 1, 1)
END_DATE = date(2024, 12, 31)
SCORE_DATE = date(2024, 12, 31)
AS_OF = datetime(2024, 12, 20, 18)
BATCH_BOUNDARIES = (datetime(2024, 4, 1), datetime(2024, 8, 1), datetime(2024, 12, 1))
WATERMARK_DELAY = timedelta(hours=1)

REPORT_MONTH = "2024-11"
BASELINE_MONTH = "2024-01"
TRAINING_CUTOFF = date(2024, 6, 30)
RETRAINING_DAY = date(2024, 10, 1)
VERSION = "v2.3"
OLD_VERSION = "v2.1"
CANDIDATE_VERSION = "candidate"

TREE_SETTINGS = TreeSettings()
# The default 50-trial search fits about 125,000 trees and takes hours; the `train` job runs that full search.
SEARCH_SETTINGS = Search(trials=2, n_trees=(200, 220))
