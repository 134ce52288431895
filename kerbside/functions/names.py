"""Parsing and normalisation of inventory column names and labels."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    from_json,
    instr,
    length,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from kerbside.schema import YEAR_PATTERN, Measure, measure_years, vehicle_types

_SUBSCRIPT_DIGITS = "₀₁₂₃₄₅₆₇₈₉"


def quoted(column: str) -> str:
    """Backtick-quote a column name so it can safely contain hyphens, dots or spaces."""
    return "`" + column.replace("`", "``") + "`"


def _constant_array(values: Sequence, data_type: str) -> Column:
    """Build an array from a single literal, which is much faster to plan than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{data_type}>")


def label_at(labels: Sequence, index: Column, data_type: str) -> Column:
    """Return ``labels[index]``, using a zero-based index."""
    return _constant_array(labels, data_type)[index]


def measure_array(measures: Sequence[Measure]) -> Column:
    """Combine the measure columns of a wide-format row into an array of doubles."""
    casts = ", ".join(
        f"try_cast({quoted(measure.column)} AS double)" for measure in measures
    )
    return expr(f"CAST(array({casts}) AS array<double>)")


def measure_labels(measures: Sequence[Measure], index: Column) -> dict[str, Column]:
    """Return the ``year`` and ``vehicle_type`` of the measure at the zero-based ``index``."""
    return {
        "year": label_at([measure.year for measure in measures], index, "int"),
        "vehicle_type": label_at(
            [measure.vehicle_type for measure in measures], index, "string"
        ),
    }


def measure_index(measures: Sequence[Measure]) -> Column:
    """Look up the zero-based measure index by ``vehicle_type`` and ``year``; null if unmatched."""
    types = vehicle_types(measures)
    years = measure_years(measures)
    indices = {
        (m.vehicle_type, m.year): i for i, m in enumerate(measures) if m.year in years
    }
    # array_position is one-based and returns 0 for an unlisted type or year.
    lookup = [
        [indices.get((name, year)) for year in (None, *years)]
        for name in (None, *types)
    ]
    type_pos = array_position(_constant_array(types, "string"), col("vehicle_type"))
    year_pos = array_position(_constant_array(years, "int"), col("year"))
    return _constant_array(lookup, "array<int>")[type_pos][year_pos]


def header_year_text(header: Column) -> Column:
    """Extract the text after the last underscore of a measure header."""
    return substring_index(header, "_", -1)


def header_year(header: Column) -> Column:
    """Parse the year from a measure header; null unless the suffix is one to nine ASCII digits."""
    text = header_year_text(header)
    return when(text.rlike(rf"\A{YEAR_PATTERN}\z"), text.try_cast("int"))


def header_vehicle_type(header: Column) -> Column:
    """Extract the text between the first and last underscores of a measure header."""
    start = instr(header, "_") + 1
    return header.substr(
        start, length(header) - length(header_year_text(header)) - start
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_pollutant(pollutant: Column) -> Column:
    """Normalise a pollutant name: ``PM2.5`` and ``pm2,5`` to ``pm25``, ``CO₂`` to ``co2``."""
    normalised = translate(_ascii_lower(pollutant), _SUBSCRIPT_DIGITS, string.digits)
    return nullif(regexp_replace(normalised, "[^a-z0-9]", ""), lit(""))


def trim_and_lower(text: Column) -> Column:
    """Trim surrounding spaces and lowercase the ASCII letters of a unit or other name."""
    return _ascii_lower(trim(text))
