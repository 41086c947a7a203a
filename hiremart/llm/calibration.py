"""Isotonic calibration: a non-decreasing map from raw scores to observed label rates."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

STEPS_PER_UNIT = 1000
LOWEST_SCORE, HIGHEST_SCORE = -1.0, 2.0


class CalibrationCurve(NamedTuple):
    """A piecewise linear curve through (`scores`, `rates`), constant outside the fitted range."""

    scores: np.ndarray
    rates: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(raw, self.scores, self.rates), 0.0, 1.0)


def fit_calibration(scored: DataFrame, default: float) -> CalibrationCurve:
    """Fit a calibration curve to the columns `raw` (roughly 0 to 1), `label` (0 or 1) and `weight`.

    Scores are aggregated into fixed-width bins in Spark, so at most 3,001 rows are collected to the driver.
    Empty input produces a constant curve at `default`.
    """
    clipped = least(greatest("raw", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    bins = scored.groupBy(F.round(clipped * STEPS_PER_UNIT).alias("step")).agg(
        F.sum(col("weight") * col("label")), F.sum("weight")
    )
    sums = np.array(sorted(bins.collect()), dtype=float)
    if not len(sums):
        return CalibrationCurve(np.zeros(1), np.full(1, default))
    return CalibrationCurve(
        sums[:, 0] / STEPS_PER_UNIT, pool_adjacent_violators(sums[:, 1], sums[:, 2])
    )


def pool_adjacent_violators(positives: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `positives / weights`."""
    pools: list[tuple[float, float, int]] = []
    for positive, weight in zip(positives, weights):
        size = 1
        while pools and pools[-1][0] * weight >= positive * pools[-1][1]:
            prev_positive, prev_weight, prev_size = pools.pop()
            positive, weight, size = (
                positive + prev_positive,
                weight + prev_weight,
                size + prev_size,
            )
        pools.append((positive, weight, size))
    return np.repeat(
        [positive / weight for positive, weight, _ in pools],
        [size for _, _, size in pools],
    )
