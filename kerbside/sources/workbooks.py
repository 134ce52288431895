"""Spark source for .xlsx files. Decodes them in parallel and maps columns to a schema by header."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sqrt,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbside import filesystem
from kerbside.functions.names import header_vehicle_type, header_year, quoted
from kerbside.operators.reshape import unpivot_measures
from kerbside.operators.sizing import read_with_split_size, compute_parallelism
from kerbside.schema import (
    DECLARED_SCHEMA,
    HEADER_PREFIX,
    ID_COLUMNS,
    ID_HEADERS,
    column_name,
    find_measures,
)
from kerbside.sources.tables import file_stream
from kerbside.sources.xlsx import READ_ERRORS, Cells, Workbook

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FILE_PATTERN = "*.[xX][lL][sS][xX]"
_FILE_OPTIONS = {"pathGlobFilter": FILE_PATTERN, "recursiveFileLookup": True}

BATCH_ROWS = 4096

# Spark's default 4 MB file open cost would create a task, a Python call and a shuffle file for
# every few small workbooks. These sizes give each task a few seconds of validation work.
OPEN_COST_BYTES = 32 * 1024
TASK_BYTES = 16 * 1024 * 1024

# Each split has to unzip the file again, so a file n times this size gets only sqrt(n) splits.
PIECE_BYTES = 128 * 1024

_SPLIT_COLUMNS = ["file_bytes", "problem", "cuts", "_piece", "_pieces"]
_VALIDATION_FIELDS = [
    ("problem", pa.string()),
    ("cuts", pa.list_(pa.list_(pa.int64()))),
]
_ROW_FIELDS = [
    ("problem", pa.string()),
    ("sheets", pa.int32()),
    ("sheet_no", pa.int32()),
    ("row_no", pa.int32()),
    ("not_numbers", pa.list_(pa.string())),
    ("other_numbers", pa.map_(pa.string(), pa.float64())),
]


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each file's ``path`` relative to ``folder``."""
    path = col("path")
    prefix = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    relative_path = when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
    return coalesce(relative_path, substring_index(path, "/", -1)).alias("file_name")


def _load_files(
    spark: SparkSession,
    folder: str,
    reader: Callable[[SparkSession], DataFrameReader | DataStreamReader],
) -> DataFrame:
    def load(session: SparkSession) -> DataFrame:
        return reader(session).load(folder, "binaryFile", FILE_SCHEMA, **_FILE_OPTIONS)

    return read_with_split_size(spark, load, TASK_BYTES, OPEN_COST_BYTES)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``file_bytes`` for every .xlsx file under ``folder``.

    Spark skips empty files and hidden files (names starting with a dot or an underscore). These
    are included with empty and null bytes respectively, so that they can be reported.
    """
    files = _load_files(spark, folder, lambda session: session.read)
    skipped_files = filesystem.list_files_recursive(spark, folder, FILE_PATTERN).join(
        files, "path", "left_anti"
    )
    file_name = _relative_file_path(spark, folder)
    placeholder_bytes = when(~file_name.rlike("(^|/)[._]"), lit(b""))
    loaded_files = files.select(file_name, col("content").alias("file_bytes"))
    return loaded_files.union(skipped_files.select(file_name, placeholder_bytes))


def watch_workbook_files(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Streaming version of :func:`read_workbook_files` that omits empty and hidden files."""
    files = _load_files(spark, folder, partial(file_stream, **options))
    return files.select(
        _relative_file_path(spark, folder), col("content").alias("file_bytes")
    )


def _validate_content(content: bytes | None) -> dict:
    if content is None:
        return {
            "problem": "hidden from Spark by a name that starts with a dot or an underscore"
        }
    try:
        return {"cuts": Workbook(content).cuts}
    except READ_ERRORS as error:
        return {
            "problem": (
                f"not a complete .xlsx file: {error!r}" if content else "an empty file"
            )
        }


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = (
            _validate_content(content.as_py()) for content in batch["file_bytes"]
        )
        result_columns = pa.array(
            list(results), pa.struct(_VALIDATION_FIELDS)
        ).flatten()
        yield pa.record_batch(
            batch.columns + result_columns,
            [*batch.schema.names, *dict(_VALIDATION_FIELDS)],
        )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file, adding its read error (``problem``) or sheet split offsets (``cuts``).

    This is several times faster than decoding the files.
    """
    validation_fields = from_arrow_schema(pa.schema(_VALIDATION_FIELDS)).fields
    return files.mapInArrow(_check, StructType(files.schema.fields + validation_fields))


def _map_cells_to_row(
    cells: Cells, header_to_column: Mapping[str, int], is_measure: Mapping[str, bool]
) -> dict:
    row = {"not_numbers": [], "other_numbers": []}
    for header, column in header_to_column.items():
        if column in cells:
            text, number = cells[column]
            if number is None:
                row["not_numbers"].append(header)
            if header in is_measure:
                row[header] = number if is_measure[header] else text
            elif number is not None:
                row["other_numbers"].append((header, number))
    return row


def _read_split_rows(
    is_measure: Mapping[str, bool],
    all_sheets: bool,
    content: bytes | None,
    problem: str | None,
    cuts: list[list[int]] | None,
    piece: int,
    num_splits: int,
) -> Iterator[dict]:
    """Yield the data rows of split ``piece``. Split 0 also yields file metadata and header rows."""
    if piece == 0:
        yield {"problem": problem} if problem else {"sheets": len(cuts)}
    if problem:
        return

    workbook = Workbook(content, cuts)
    for sheet_no, sheet in enumerate(
        workbook.sheets[: None if all_sheets else 1], start=1
    ):
        header_to_column: dict[str, int] = {}
        for row_no, cells in workbook.rows(sheet, piece, num_splits):
            position = {"sheet_no": sheet_no, "row_no": row_no}
            if row_no > 1:
                yield position | _map_cells_to_row(cells, header_to_column, is_measure)
                continue
            for column in sorted(cells):
                header_to_column.setdefault(cells[column][0], column)
            if piece == 0:
                yield position | {"not_numbers": list(header_to_column)}


def _decode_batches(
    batches: Iterator[pa.RecordBatch], declared: pa.Schema, all_sheets: bool
) -> Iterator[pa.RecordBatch]:
    is_measure = {field.name: field.type == pa.float64() for field in declared}
    row_type = pa.struct([*_ROW_FIELDS, *declared])
    for batch in batches:
        files = batch.drop_columns(_SPLIT_COLUMNS)
        rows = (
            (index, row)
            for index, split in enumerate(zip(*batch.select(_SPLIT_COLUMNS).columns))
            for row in _read_split_rows(
                is_measure, all_sheets, *(value.as_py() for value in split)
            )
        )
        while chunk := list(islice(rows, BATCH_ROWS)):
            indices, values = zip(*chunk)
            yield pa.record_batch(
                files.take(list(indices)).columns
                + pa.array(values, row_type).flatten(),
                names=files.schema.names + [field.name for field in row_type],
            )


def _split_and_repartition(files: DataFrame) -> DataFrame:
    """Validate each file once, split it based only on its size, and repartition the splits evenly.

    Shuffling the compressed bytes costs about 1% as much as decoding them.
    """
    num_splits = greatest(ceil(sqrt(length("file_bytes") / PIECE_BYTES)), lit(1))
    return (
        validate_files(files)
        .withColumn("_pieces", num_splits)
        .withColumn("_piece", explode(sequence(lit(0), col("_pieces") - 1)))
        .repartition(compute_parallelism(files.sparkSession))
    )


def decode_workbooks(
    files: DataFrame, schema: StructType = DECLARED_SCHEMA, all_sheets: bool = False
) -> DataFrame:
    """Decode ``file_bytes`` into the rows of each file's first sheet, or of all its sheets.

    Each file produces one metadata row with a null ``row_no``, holding its sheet count
    (``sheets``) or read error (``problem``). Each non-empty sheet row produces a row with:

    - one column per header in ``schema``: the cell's raw text, or its numeric value for a measure;
    - ``other_numbers``: the numeric values of undeclared columns, keyed by header;
    - ``not_numbers``: the headers of its text, boolean and error cells. For row 1, all headers.

    Headers are matched exactly and in any order. For duplicate headers, the leftmost is used.
    """
    passthrough_fields = files.drop("file_bytes").schema.fields
    decoded_fields = from_arrow_schema(pa.schema(_ROW_FIELDS)).fields + schema.fields
    decode = partial(
        _decode_batches, declared=to_arrow_schema(schema), all_sheets=all_sheets
    )
    return _split_and_repartition(files).mapInArrow(
        decode, StructType(passthrough_fields + decoded_fields)
    )


def _data_rows(decoded: DataFrame, headers: Sequence[str]) -> DataFrame:
    return decoded.where("row_no > 1").withColumnsRenamed(
        {h: column_name(h) for h in headers}
    )


def select_declared_rows(
    decoded: DataFrame, keep: Sequence[str], schema: StructType = DECLARED_SCHEMA
) -> DataFrame:
    """Select the ``schema`` columns from the data rows, dropping rows where all are null."""
    columns = [quoted(column_name(header)) for header in schema.names]
    wide_rows = _data_rows(decoded, schema.names).selectExpr(*keep, "row_no", *columns)
    return wide_rows.dropna(how="all", subset=columns)


def declared_facts(
    decoded: DataFrame, keep: Sequence[str] = (), schema: StructType = DECLARED_SCHEMA
) -> DataFrame:
    """Unpivot the measure columns in ``schema`` into one fact per numeric cell."""
    measures = find_measures(schema.names, HEADER_PREFIX)
    facts = unpivot_measures(
        _data_rows(decoded, ID_HEADERS), measures, [*keep, *ID_COLUMNS]
    )
    return facts.where("emissions IS NOT NULL")


def extract_undeclared_facts(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one fact, with its ``header_text``, per numeric cell in undeclared measure columns."""
    header = col("header_text")
    return (
        _data_rows(decoded, ID_HEADERS)
        .select(
            *keep,
            *ID_COLUMNS,
            explode("other_numbers").alias("header_text", "emissions"),
        )
        .where(header.startswith(HEADER_PREFIX))
        .withColumns(
            {"year": header_year(header), "vehicle_type": header_vehicle_type(header)}
        )
    )
