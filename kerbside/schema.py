"""Emissions inventory schema: shared constants and the naming convention for measure columns."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The declared workbook layout: three identifiers, then one measure per vehicle class and year.
ID_HEADERS = ("TOID", "pollutant", "emissions_units")
HEADER_PREFIX = "Road_"
VEHICLE_CLASSES = (
    "Car-Diesel",
    "Car-Electric",
    "Car-Petrol",
    "LGV-Diesel",
    "LGV-Electric",
    "HGV-Rigid",
    "HGV-Articulated",
    "TfL-Bus",
    "Non-TfL-Bus-or-Coach",
    "Taxi",
    "Motorcycle",
)
YEARS = (2019, 2025, 2030)

POLLUTANTS = ("co2", "nox", "pm10", "pm25")

ID_COLUMNS = ("toid", "pollutant", "emissions_units")
COLUMN_PREFIX = "road_"
FACT_COLUMNS = (*ID_COLUMNS, "year", "vehicle_type", "emissions")

# The source's reported total across all classes. Treating it as a class would double-count.
TOTAL = "total"

# The business key of a feed record, and the columns that order the revisions of each key.
VALUE_KEY = ("toid", "pollutant", "vehicle_type", "year")
REVISION_ORDER = ("reported_at", "record_id")

YEAR_PATTERN = " *[0-9]{1,9} *"


class Measure(NamedTuple):
    """A wide-table column, with the vehicle type and year encoded in its name."""

    column: str
    vehicle_type: str
    year: int | None


def find_measures(
    columns: Iterable[str], prefix: str = COLUMN_PREFIX, exclude: Collection[str] = ()
) -> list[Measure]:
    """Parse columns named ``<prefix><vehicle_type>_<year>``, skipping the types in ``exclude``."""
    measures = []
    for column in columns:
        vehicle_type, _, year_text = column.removeprefix(prefix).rpartition("_")
        if column.startswith(prefix) and vehicle_type not in exclude:
            year = int(year_text) if re.fullmatch(YEAR_PATTERN, year_text) else None
            measures.append(Measure(column, vehicle_type, year))
    return measures


def class_measures(columns: Iterable[str]) -> list[Measure]:
    """Return the measures for individual vehicle classes, excluding reported totals."""
    return find_measures(columns, exclude=(TOTAL,))


def vehicle_types(measures: Iterable[Measure]) -> list[str]:
    """Return the distinct vehicle types in ``measures``, in column order."""
    return list(dict.fromkeys(measure.vehicle_type for measure in measures))


def measure_years(measures: Iterable[Measure]) -> list[int]:
    """Return the distinct years in ``measures``, in ascending order."""
    return sorted({measure.year for measure in measures} - {None})


def column_name(header: str) -> str:
    """Convert a header to a column name, e.g. ``Road_HGV-Rigid_2019`` to ``road_hgv_rigid_2019``."""
    return header.lower().replace("-", "_")


def workbook_schema(
    classes: Iterable[str] = VEHICLE_CLASSES, years: Collection[int] = YEARS
) -> StructType:
    """Build the expected workbook schema, using the sheet headers as field names."""
    id_fields = [StructField(header, StringType()) for header in ID_HEADERS]
    measure_fields = [
        StructField(f"{HEADER_PREFIX}{vehicle_class}_{year}", DoubleType())
        for vehicle_class in classes
        for year in years
    ]
    return StructType(id_fields + measure_fields)


DECLARED_SCHEMA = workbook_schema()
