"""Missing-value removal and quantile-based outlier trimming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.quantiles import (
    QuantileBrackets,
    Quantile,
    group_order_statistics,
    locate_quantiles,
    nearest_rank,
)
from kerbside.workspace import materialize

# Values below the 1st and above the 99th percentile are outliers.
TRIM_QUANTILES = (0.01, 0.99)


@dataclass(frozen=True)
class TrimBounds:
    """Inclusive trim bounds (None if there are no values) and the associated row counts."""

    lo: float | None
    hi: float | None
    loaded: int
    present: int
    kept: int

    @classmethod
    def between(cls, quantile_brackets: QuantileBrackets) -> TrimBounds:
        """Build bounds that span from the lower bracket to the upper bracket, inclusive."""
        present, missing, brackets = quantile_brackets
        if not present:
            return cls(None, None, loaded=missing, present=0, kept=0)
        lower, upper = brackets
        kept_count = upper.before + upper.size - lower.before
        return cls(
            lower.low,
            upper.high,
            loaded=present + missing,
            present=present,
            kept=kept_count,
        )

    def columns(self) -> tuple[Column, Column]:
        return lit(self.lo).cast("double"), lit(self.hi).cast("double")


def drop_missing(df: DataFrame, value: str = "emissions") -> DataFrame:
    """Drop rows whose value is null or NaN. Zeros, infinities and null identifiers are kept."""
    return df.dropna(subset=value)


def compute_trim_bounds(
    df: DataFrame,
    value: str = "emissions",
    probabilities: tuple[float, float] = TRIM_QUANTILES,
    relative_error: float = 0.0,
) -> TrimBounds:
    """Compute the lower and upper trim quantiles. Both are values that occur in the data.

    A ``relative_error`` lets each bound widen by up to that fraction of the values, which can
    save a pass. An error as large as a tail may leave that tail untrimmed.
    """
    if probabilities[0] > probabilities[1]:
        raise ValueError(f"The lower quantile must come first: {probabilities}")
    quantiles = [Quantile(probability, relative_error) for probability in probabilities]
    return TrimBounds.between(locate_quantiles(df, value, quantiles))


def trim(df: DataFrame, bounds: TrimBounds, value: str = "emissions") -> DataFrame:
    """Keep the rows within the inclusive bounds. Null and NaN values are always dropped."""
    return df.filter(col(value).between(*bounds.columns()))


def trim_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "emissions",
    probabilities: tuple[float, float] = TRIM_QUANTILES,
) -> DataFrame:
    """Trim each group to its own exact bounds, which are added as ``lo`` and ``hi``."""
    ranks = {"lo": nearest_rank(probabilities[0]), "hi": nearest_rank(probabilities[1])}
    bounds = materialize(group_order_statistics(df, keys, value, ranks).drop("n"))
    return join_broadcast_or_salted(df, bounds, keys).filter(
        col(value).between(col("lo"), col("hi"))
    )
