"""Deterministic train/holdout split for evaluating on unseen reviews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a review is in the holdout set.

    Depends only on ``review_id``, so the split stays stable as the table grows.
    """
    return F.col("review_id") % HOLDOUT_MODULUS == 0
