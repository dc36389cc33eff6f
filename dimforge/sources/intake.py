"""Taking uploaded records into staging: good ones are appended, bad ones are set aside with the reason.

Everything an upload brings is stored under its name, and a marker written last makes it visible.
An upload that failed midway is written anew by the next attempt, and one that is complete is never
taken in again, so no record is staged twice.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null_sql, lenient_number_sql, quote
from dimforge.operators.numbering import dense_ids
from dimforge.schema import EXPORT_COLUMNS, EXPORT_NAMES, NUMERIC_COLUMNS, text_limit
from dimforge.session import discard, exists, stored

SCHEMAS = {
    "staged": ", ".join(f"{quote(n)} {t.simpleString()}" for n, t in EXPORT_COLUMNS) + ", source_file string, row_no int, loaded_at timestamp",
    "quarantine": ", ".join(f"{quote(n)} string" for n in EXPORT_NAMES)
    + ", source_file string, row_no int, problems array<struct<column_name: string, problem: string>>",
    "load_batches": "batch_id bigint, source_file string, loaded_at timestamp, row_count bigint",
    "uploads": "batches bigint",
}

def judged_records(records: DataFrame) -> DataFrame:
    """``records`` (text columns, see ``read_export_files``) with ``problems``: an array of (column_name, problem), empty if there are none.

    ``field_count``: fewer or more fields than the file's header, with no column and no further
    judgement; ``type``: text in a number column that isn't a number of its type; ``length``: text
    longer than the staging table allows.
    """
    cleaned = records.selectExpr("*", *[f"{blank_to_null_sql(quote(n))} AS {quote('_clean_' + n)}" for n in NUMERIC_COLUMNS])
    checks = []
    for name, kind in EXPORT_COLUMNS:
        if name in NUMERIC_COLUMNS:
            text = quote("_clean_" + name)
            checks.append((name, "type", f"{text} IS NOT NULL AND {lenient_number_sql(text, kind)} IS NULL"))
        elif text_limit(name) is not None:
            checks.append((name, "length", f"length({quote(name)}) > {text_limit(name)}"))
    found = ", ".join(f"CASE WHEN {broken} THEN struct('{name}' AS column_name, '{problem}' AS problem) END" for name, problem, broken in checks)
    width = "array(struct(CAST(NULL AS STRING) AS column_name, 'field_count' AS problem))"
    return cleaned.selectExpr(*[quote(c) for c in records.columns], f"CASE WHEN _complete THEN array_compact(array({found})) ELSE {width} END AS problems")


def _typed() -> list[Column]:
    return [
        F.expr(lenient_number_sql(blank_to_null_sql(quote(n)), t) if n in NUMERIC_COLUMNS else quote(n)).alias(n) for n, t in EXPORT_COLUMNS
    ]


class UploadIntake:
    """Staging, quarantine and load batches below ``root``, one partition per upload."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def complete(self, upload: str) -> bool:
        """Whether all of an upload has been taken in."""
        return exists(self.spark, f"{self.root}/uploads/upload={upload}/_SUCCESS")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS[table]}, upload string").parquet(f"{self.root}/{table}")

    def read(self, table: str) -> DataFrame:
        """Rows of ``staged``, ``quarantine`` or ``load_batches`` from complete uploads, with the upload's name."""
        rows = self._read(table)
        return rows.join(self._read("uploads").select("upload"), "upload", "left_semi").select(*rows.columns)

    def take_in(self, records: DataFrame, upload: str) -> None:
        """Stage the good records of an upload and set the others aside; does nothing if the upload is complete.

        Each file with a staged record gets a load batch, numbered on from the batches of earlier
        uploads. One upload is taken in at a time.
        """
        if not re.fullmatch(r"[\w.-]+", upload):
            raise ValueError(f"an upload's name may have letters, digits, '_', '.' and '-': {upload!r}")
        if self.complete(upload):
            return
        loaded_at = F.timestamp_micros(F.lit(time.time_ns() // 1000))
        last = 0
        if exists(self.spark, f"{self.root}/uploads"):
            last = self.read("load_batches").agg(F.max("batch_id")).first()[0] or 0
        # The files are read once, then both kinds of records are taken from the stored result.
        judged = stored(judged_records(records), "judged")
        good = F.size("problems") == 0
        place = [F.col("source_file"), F.col("row_no").cast("int").alias("row_no")]
        staged = judged.where(good).select(*_typed(), *place, loaded_at.alias("loaded_at"))
        self._write(staged, "staged", upload)
        self._write(judged.where(~good).select(*EXPORT_NAMES, *place, "problems"), "quarantine", upload)
        files = judged.where(good).groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        batches = dense_ids(files, ["source_file"], "batch_id", start=last + 1)
        self._write(batches.select("batch_id", "source_file", loaded_at.alias("loaded_at"), "row_count"), "load_batches", upload)
        discard(judged)
        written = self._read("load_batches").where(F.col("upload") == upload)
        self._write(written.agg(F.count(F.lit(1)).alias("batches")).coalesce(1), "uploads", upload)

    def _write(self, rows: DataFrame, table: str, upload: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/upload={upload}")
