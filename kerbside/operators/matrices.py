"""Pivot and unpivot matrices whose columns come from arbitrary labels in the data."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from kerbside.functions.names import label_at, quoted
from kerbside.operators.ordering import number_summary_rows

Label = str | int | None


def _column_names(labels: Sequence[Label], reserved_name: str) -> list[str]:
    """Use unique alphanumeric labels as column names; sanitize and number all other labels."""
    sanitized = [
        re.sub("[^A-Za-z0-9]", "", "" if label is None else str(label))
        for label in labels
    ]
    exact_names = [
        name if name == str(label) else "" for name, label in zip(sanitized, labels)
    ]
    name_counts = Counter(name.lower() for name in (*exact_names, reserved_name))
    return [
        (
            exact
            if exact and name_counts[exact.lower()] == 1
            else f"{name or 'column'}_{index}"
        )
        for index, (name, exact) in enumerate(zip(sanitized, exact_names), start=1)
    ]


def pivot_to_matrix(
    summary: DataFrame, index_col: str, pivot_col: str, value: str, prefix: str = ""
) -> DataFrame:
    """Pivot a summary that has at most one row per cell. Missing cells are null.

    Each label in ``pivot_col``, including null, becomes a column, in ascending order. The original
    label is stored in the column metadata, which Parquet preserves and :func:`get_column_labels`
    reads.
    """
    label_rows = summary.select(pivot_col).distinct().collect()
    labels = sorted(
        (label for (label,) in label_rows), key=lambda label: (label is not None, label)
    )
    agg_exprs = (
        F.max(when(col(pivot_col).eqNullSafe(label), col(value))).alias(
            prefix + name, metadata={"label": json.dumps(label)}
        )
        for label, name in zip(labels, _column_names(labels, index_col))
    )
    return (
        summary.groupBy(index_col).agg(*agg_exprs).orderBy(index_col)
        if labels
        else summary.select(index_col)
    )


def get_column_labels(wide_df: DataFrame) -> dict[str, Label]:
    """Map the column names of a :func:`pivot_to_matrix` result to their labels, in order."""
    return {
        f.name: json.loads(f.metadata["label"])
        for f in wide_df.schema
        if "label" in f.metadata
    }


def unpivot_matrix(wide_df: DataFrame) -> DataFrame:
    """Unpivot a :func:`pivot_to_matrix` result to cells with axis labels and 1-based indices."""
    index_col = wide_df.columns[0]
    labels = get_column_labels(wide_df)
    values = array(*map(quoted, labels)).cast("array<double>")
    label_strings = [None if label is None else str(label) for label in labels.values()]
    cells = number_summary_rows(wide_df, [index_col], "_row").select(
        "_row", index_col, posexplode(values).alias("_column", "_value")
    )
    return cells.select(
        col("_row").alias("row_no"),
        (col("_column") + 1).alias("column_no"),
        col(index_col).cast("string").alias("row_label"),
        label_at(label_strings, col("_column"), "string").alias("column_label"),
        col("_value").alias("value"),
    )
