"""K-fold cross-fitting: each link is predicted by a model trained on the other folds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from kerbside.workspace import run_concurrently

NUM_FOLDS = 4


def link_fold() -> Column:
    """Assign a fold by hashing the link id, so the assignment is deterministic across runs."""
    return pmod(xxhash64("toid"), lit(NUM_FOLDS)).cast("int")


def out_of_fold_totals(totals: np.ndarray) -> np.ndarray:
    """For each fold along the first axis, sum the totals of all other folds."""
    return sum(np.roll(totals, shift, axis=0) for shift in range(1, NUM_FOLDS))


def cross_predict(
    links: DataFrame, fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``fit_and_predict(training, held_out)`` concurrently per fold and union the results."""
    fold = link_fold()
    jobs = (
        partial(
            fit_and_predict,
            links.filter(fold != fold_id),
            links.filter(fold == fold_id),
        )
        for fold_id in range(NUM_FOLDS)
    )
    return reduce(DataFrame.unionByName, run_concurrently(links.sparkSession, jobs))
