"""Small input tables for tests. All IDs, names and values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

YEARS = (2019, 2025, 2030)
CLASSES = {
    "car_diesel": ("car", "diesel"),
    "car_electric": ("car", "electric"),
    "car_petrol": ("car", "petrol"),
    "lgv_diesel": ("van", "diesel"),
    "lgv_electric": ("van", "electric"),
    "hgv_rigid": ("lorry", "diesel"),
    "hgv_articulated": ("lorry", "diesel"),
    "tfl_bus": ("bus", "mixed"),
    "non_tfl_bus_or_coach": ("bus", "diesel"),
    "taxi": ("hire", "mixed"),
    "motorcycle": ("motorcycle", "petrol"),
}
# The inventory includes one vehicle class that is missing from the lookup table.
INVENTORY_TYPES = (*CLASSES, "phv_diesel")
MEASURES = [
    f"road_{name}_{year}" for name in (*INVENTORY_TYPES, "total") for year in YEARS
]

TEXT = pa.string()
DOUBLE = pa.float64()
LONG = pa.int64()
TIME = pa.timestamp("us")
IDS = {"toid": TEXT, "pollutant": TEXT, "emissions_units": TEXT}
SCHEMAS = {
    "link_inventory": IDS | dict.fromkeys(MEASURES, DOUBLE) | {"roadside_note": TEXT},
    "inventory_workbooks": {
        "workbook_id": LONG,
        "file_name": TEXT,
        "received_at": TIME,
        "file_bytes": pa.binary(),
    },
    "emission_records": {
        "record_id": LONG,
        **IDS,
        "year": pa.int32(),
        "vehicle_type": TEXT,
        "emissions": DOUBLE,
        "reported_at": TIME,
        "received_at": TIME,
    },
    "sheet_cells": {"cell_id": LONG, **IDS, "header_text": TEXT, "cell_text": TEXT},
    "road_links": dict.fromkeys(("toid", "road_name", "district", "road_class"), TEXT)
    | {"length_m": DOUBLE, "start_node": LONG, "end_node": LONG},
    "vehicle_classes": dict.fromkeys(
        ("vehicle_type", "header_label", "vehicle_group", "fuel"), TEXT
    ),
    "unit_factors": {"emissions_units": TEXT, "factor": DOUBLE},
}
LOOKUPS = {
    "vehicle_classes": [
        {
            "vehicle_type": name,
            "header_label": name.title(),
            "vehicle_group": group,
            "fuel": fuel,
        }
        for name, (group, fuel) in CLASSES.items()
    ],
    "unit_factors": [
        {"emissions_units": "tonnes/year", "factor": 1.0},
        {"emissions_units": "kt/year", "factor": 1000.0},
    ],
}


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table to simulate newly arrived data."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for the two default lookups."""
    for table_name in SCHEMAS:
        rows = (LOOKUPS | tables).get(table_name, [])
        for file_index in range(files):
            add_file(data_dir, table_name, rows[file_index::files])
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def record(
    record_id: int, emissions: float | None, reported=1, received=1, **overrides
) -> dict:
    """Build a feed record with a default key. ``reported`` and ``received`` are months of 2024."""
    return {
        "record_id": record_id,
        "toid": "a",
        "pollutant": "nox",
        "emissions_units": "tonnes/year",
        "year": 2019,
        "vehicle_type": "taxi",
        "emissions": emissions,
        "reported_at": reported and datetime(2024, reported, 1),
        "received_at": datetime(2024, received, 2),
    } | overrides


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties and malformed strings.

    The data is skewed: one hot key accounts for about a third of the rows.
    """
    rng = random.Random(7)
    toids = [f"link{i:02d}" for i in range(60)]
    pollutant_variants = [
        None,
        "",
        " nox",
        "NOx",
        "pm2,5",
        'pm "x"',
        "CO₂",
        "a|b\r\nc\\",
        "Ａ",
        "𝐀",
    ]

    def generate_ids() -> dict:
        if rng.random() < 1 / 3:
            return {
                "toid": "ring",
                "pollutant": "nox",
                "emissions_units": "tonnes/year",
            }
        return {
            "toid": rng.choice([*toids, None, "", "LINK01", "link01 ", "stray"]),
            "pollutant": rng.choice(
                ["nox", "nox", "co2", "pm10", "pm25"] * 8 + pollutant_variants
            ),
            "emissions_units": rng.choice(
                ["tonnes/year"] * 15 + ["kt/year", " Tonnes/Year", "see note", None]
            ),
        }

    def generate_emissions() -> float | None:
        if rng.random() < 0.04:
            return rng.choice(
                [None] * 6 + [math.nan] * 3 + [-999.0, -0.25, math.inf, -math.inf]
            )
        # Use multiples of a power of two so floating-point sums are exact in any order.
        typical_value = round(rng.lognormvariate(0, 2) * 4096) / 4096
        return rng.choice([typical_value] * 8 + [0.0, -0.0, 2.5])

    inventory = []
    for _ in range(420):
        row = generate_ids() | {measure: generate_emissions() for measure in MEASURES}
        for year in YEARS:
            year_cols = [f"road_{name}_{year}" for name in INVENTORY_TYPES]
            row[f"road_total_{year}"] = sum(
                row[c] or 0 for c in year_cols
            ) * rng.choice([1, 1, 1.5])
            if rng.random() < 0.1:
                row |= dict.fromkeys(year_cols, rng.choice([None, 0.0]))
        inventory.append(row | {"roadside_note": rng.choice([None, "two\nlines"])})
    inventory += [*inventory[:25], {}, {"toid": "blank", "pollutant": "nox"}]
    inventory += [row | {"toid": f"twin of {row['toid']}"} for row in inventory[:30]]

    records = []
    for record_id in range(1500):
        received = datetime(
            2024, rng.choice([1, 2, 3, 5]), rng.choice([1, 10, 11]), 0, 30
        )
        delay = timedelta(hours=rng.choice([-1, 0, 1, 24, 25, 900]))
        row = generate_ids() | {
            "record_id": record_id,
            "year": 2019,
            "vehicle_type": "taxi",
        }
        if row["toid"] != "ring":
            row["year"] = rng.choice([*YEARS * 6, None, 19])
            row["vehicle_type"] = rng.choice(
                [*INVENTORY_TYPES, *["taxi"] * 20, "total", None]
            )
        records.append(
            row
            | {
                "emissions": generate_emissions(),
                "reported_at": None if rng.random() < 0.05 else received - delay,
                "received_at": received,
            }
        )
    records += rng.choices(records, k=150)
    rng.shuffle(records)

    road_links = [
        {
            "toid": toid,
            "district": rng.choice(["North", "South", "Öst", None]),
            "road_class": rng.choice(["local", "primary", None]),
            "length_m": rng.choice(
                [rng.uniform(10, 900)] * 12 + [None, 0.0, -1.0, math.nan]
            ),
            "start_node": rng.choice([*range(8), None]),
            "end_node": rng.choice([*range(8), None]),
        }
        for toid in [*toids, "ring", "unused"]
    ]

    headers = [
        "Road_Taxi_2019",
        "Road_Heavy_Goods_2030",
        "Road_2019",
        "Road_",
        "Road__ 2025 ",
    ]
    headers += [
        "Road_Vélo_２０１９",
        "Road_Taxi_1234567890",
        "Road_Taxi_2019\n",
        "Road_Taxi_+19",
    ]
    headers += [" Road_Taxi_2019", "road_Taxi_2019", "RoadXTaxi_2019", None]
    cell_texts = [
        "1.5",
        " .5 ",
        "7.",
        "+1E-3",
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "nan",
    ]
    cell_texts += [
        "inf",
        "1,204.5",
        "3d",
        "0x10",
        "１２",
        "1\n",
        "\t1",
        ".",
        "e5",
        "",
        "  ",
        None,
    ]
    cell_texts += ["9" * 20_000 + "x"]
    pairs = [(header, text) for header in headers for text in cell_texts]
    cells = [
        generate_ids() | {"cell_id": cell_id, "header_text": header, "cell_text": text}
        for cell_id, (header, text) in enumerate(pairs)
    ]
    return {
        "link_inventory": inventory,
        "emission_records": records,
        "road_links": road_links,
        "sheet_cells": cells,
    }
