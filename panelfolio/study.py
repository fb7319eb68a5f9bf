"""Default study configuration and hyperparameters for the cluster momentum strategy."""

from datetime import date
from typing import NamedTuple

# Months ending after a cutoff are excluded, so the training period ends in December 2016.
TRAINING_CUTOFF = date(2017, 1, 1)
FULL_CUTOFF = date(2023, 1, 1)

# Ratio columns with more missing values than this are dropped.
MAX_MISSING = 20_000

# Transaction cost as a fraction of the amount traded.
TRADING_COST = 0.001


class Parameters(NamedTuple):
    """Strategy hyperparameters, named to match the columns of the ``trials`` table.

    ``n`` is the lookback window in months, ``f`` the rebalance interval in months, ``v`` the
    fraction of variance retained by PCA, and ``k`` the number of clusters.
    """

    n: int
    f: int
    v: float
    k: int


# Baseline parameters, and those selected by tuning on the training period.
INITIAL = Parameters(n=3, f=1, v=0.9, k=15)
TUNED = Parameters(n=9, f=7, v=0.11384586984345649, k=25)

# Hyperparameter search space. Integer ranges are inclusive; v lies strictly between 0 and 1.
SEARCH_RANGES = {"n": (2, 12), "f": (1, 12), "k": (1, 50)}
SEARCH_TRIALS = 500
