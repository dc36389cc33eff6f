"""CSV export files: materialising them from line tables and reading them by header.

Every file names its columns in its own header, and Spark applies one schema
per read, so files are grouped by header layout and read once per layout.
The layout is part of the folder structure written here, which lets each read
address its files by folder instead of by a driver-side file list. A quoted
line break keeps a record together, so every file is read whole by one task;
record numbers come from the scan position inside that task. The records of all
layouts are stored in one table, so later steps don't depend on how many there are.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.schema import EXPORT_NAMES, EXPORT_TYPES
from dimforge.session import stored, stored_in_parts

BYTE_ORDER_MARK = "﻿"
# Marks a cell as NULL only when it literally holds this text, so the reader
# keeps an unquoted empty cell (NULL) apart from a quoted "" (empty string).
_NULL_SENTINEL = "\u0000\u0001null\u0001\u0000"
# One CSV field and the comma before it: quoted (with "" as an escaped quote, line breaks
# allowed), quoted but never closed, where the last "" has to close it, or unquoted. No part
# of the pattern gives back what it has matched, so long fields need no stack.
_FIELD_PATTERN = r'(?s),("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+(?=""))*+"|[^,"]*+)'
# Layouts read by one job. The plan of a job grows with them, and the driver holds it.
LAYOUTS_AT_ONCE = 16


@dataclass(frozen=True)
class Layout:
    """One distinct header: its folder key and its column names in file order."""

    key: int
    columns: list[str]


def write_export_files(lines: DataFrame, folder: str) -> list[Layout]:
    """Write one CSV file per ``file_name`` from (file_name, line_no, line_text) rows.

    Files land in ``folder/layout=<k>/file_name=<name>/``; the returned layouts
    list each distinct header once (their number is bounded by the distinct
    header forms, not by the data). Rows are sorted by (layout, file_name,
    line_no): the partitioned writer needs its partition columns as the leading
    sort keys, and any other order would make it re-sort and lose line order.
    """
    heads = lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(F.col("line_text"), f"^{BYTE_ORDER_MARK}", "").alias("header")
    )
    heads = stored(heads.withColumn("layout", F.xxhash64("header")), "headers")
    (
        lines.join(heads.select("file_name", "layout"), "file_name")
        .repartition("file_name")
        .sortWithinPartitions("layout", "file_name", "line_no")
        .select("line_text", "layout", "file_name")
        .write.mode("overwrite")
        .partitionBy("layout", "file_name")
        .text(folder)
    )
    layouts = heads.select("layout", "header").distinct().collect()
    return [Layout(int(r["layout"]), header_columns(r["header"])) for r in layouts]


def header_columns(header: str) -> list[str]:
    """Column names of a CSV header, quoted or not; a header without any known name is an error."""
    names = [name.strip() for name in next(csv.reader([header], skipinitialspace=True), [])]
    if not set(names) & set(EXPORT_NAMES):
        raise ValueError(f"not a header of export columns: {header!r}")
    return names


def _read_layout(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    fields = [T.StructField(c, T.StringType(), True) for c in layout.columns]
    fields += [T.StructField("_corrupt_record", T.StringType(), True), T.StructField("file_name", T.StringType(), True)]
    raw = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", _NULL_SENTINEL)
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(f"{folder}/layout={layout.key}")
    )
    scanned = raw.withColumn("_scan_pos", F.monotonically_increasing_id())
    width = F.size(F.regexp_extract_all(F.concat(F.lit(","), F.col("_corrupt_record")), F.lit(_FIELD_PATTERN), F.lit(0)))
    n = len(layout.columns)
    present_fields = F.when(F.col("_corrupt_record").isNull(), F.lit(n)).otherwise(F.least(width, F.lit(n)))
    return scanned.select(
        *[F.col(f"`{c}`").alias(c) for c in layout.columns],
        present_fields.alias("_fields"),
        F.coalesce(width == n, F.lit(True)).alias("_complete"),
        F.col("file_name").alias("source_file"),
        "_scan_pos",
    )


def read_export_files(spark: SparkSession, folder: str, layouts: list[Layout]) -> DataFrame:
    """All records of the files, as text named by each file's own header.

    Output: the 50 export columns (text, NULL for unquoted empty or missing
    cells, '' for a quoted empty cell), ``_fields`` (number of fields the record
    really has, up to its header's width), ``_complete`` (whether it has exactly
    as many as its header), ``_present`` (names in header order),
    ``source_file`` and ``row_no`` (record number from 1 within its file).
    """
    parts = []
    for layout in layouts:
        frame = _read_layout(spark, folder, layout)
        header = F.array(*[F.lit(c) for c in layout.columns])
        frame = frame.withColumn("_present", F.slice(header, 1, F.col("_fields")))
        frame = frame.select(
            *[F.col(c) if c in layout.columns else F.lit(None).cast("string").alias(c) for c in EXPORT_NAMES],
            "_fields",
            "_complete",
            "_present",
            "source_file",
            "_scan_pos",
        )
        parts.append(frame)
    if not parts:
        empty = T.StructType(
            [T.StructField(c, T.StringType()) for c in EXPORT_NAMES]
            + [
                T.StructField("_fields", T.IntegerType()),
                T.StructField("_complete", T.BooleanType()),
                T.StructField("_present", T.ArrayType(T.StringType())),
                T.StructField("source_file", T.StringType()),
                T.StructField("row_no", T.LongType()),
            ]
        )
        return spark.createDataFrame([], empty)
    groups = [parts[i : i + LAYOUTS_AT_ONCE] for i in range(0, len(parts), LAYOUTS_AT_ONCE)]
    records = stored_in_parts((reduce(DataFrame.unionByName, group) for group in groups), "records")
    # One small row for each file: stored, so that Spark knows its size and leaves the records where they are.
    starts = stored(records.groupBy("source_file").agg(F.min("_scan_pos").alias("_first_pos")), "file-starts")
    return records.join(starts, "source_file").select(
        *EXPORT_NAMES,
        "_fields",
        "_complete",
        "_present",
        "source_file",
        (F.col("_scan_pos") - F.col("_first_pos") + 1).cast("bigint").alias("row_no"),
    )


def empty_as_null(records: DataFrame) -> DataFrame:
    """Turn quoted empty cells into NULL as well, for readers that do not tell them apart."""
    return records.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in EXPORT_NAMES else F.col(c) for c in records.columns]
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Convert text cells to the staged types; a value that does not parse aborts the job."""
    out = []
    for name in EXPORT_NAMES:
        dtype = EXPORT_TYPES[name]
        if isinstance(dtype, T.StringType):
            out.append(F.col(name))
            continue
        converted = F.col(name).try_cast(dtype)
        bad = F.col(name).isNotNull() & converted.isNull()
        message = F.concat(F.lit(f"cannot load value as {dtype.simpleString()} in column {name}: "), F.col(name))
        out.append(F.when(bad, F.raise_error(message).cast(dtype)).otherwise(converted).alias(name))
    rest = [c for c in records.columns if c not in EXPORT_NAMES]
    return records.select(*out, *rest)


def files_as_messages(records: DataFrame) -> DataFrame:
    """One keyed JSON message per record: fields present in the record, NULL as "", plus ``_file``."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("key"), F.coalesce(F.col(c), F.lit("")).alias("value")) for c in EXPORT_NAMES]
    )
    entries = F.filter(cells, lambda cell: F.array_contains(F.col("_present"), cell["key"]))
    with_file = F.concat(entries, F.array(F.struct(F.lit("_file").alias("key"), F.col("source_file").alias("value"))))
    return records.select(
        F.concat(F.col("source_file"), F.lit("-"), F.col("row_no").cast("string")).alias("msg_key"),
        F.to_json(F.map_from_entries(with_file)).alias("msg_value"),
        "source_file",
        "row_no",
    )
