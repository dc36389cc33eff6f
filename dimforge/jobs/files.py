"""Jobs over raw CSV export files: typed staging, reading by header, and publishing as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.numbering import dense_ids
from dimforge.schema import EXPORT_NAMES
from dimforge.session import read_table, stored, work_path
from dimforge.sources.csv_files import (
    empty_as_null,
    files_as_messages,
    read_export_files,
    typed_records,
    write_export_files,
)
from dimforge.sources.intake import UploadIntake
from dimforge.sources.publish import publish_messages

# Columns of the typed staging table written by the file load.
STAGED_FILE_COLUMNS = [*EXPORT_NAMES, "source_file", "load_batch_id", "row_no"]


def export_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Write the CSV files held as lines in ``export_lines`` and read every record back by header."""
    files = work_path(spark, name)
    layouts = write_export_files(read_table(spark, folder, "export_lines"), files)
    return read_export_files(spark, files, layouts)


def load_files(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Type the records (aborting on a bad value), number the files, write staging table, then batch registry."""
    typed = typed_records(records)
    files = typed.select("source_file").distinct()
    # Stored, so that Spark sees how small it is and need not move the records to join it.
    batches = stored(dense_ids(files, ["source_file"], "load_batch_id"), "batches")
    staged = typed.join(batches, "source_file").select(
        *[F.col(c).cast("int").alias(c) if c == "row_no" else F.col(c) for c in STAGED_FILE_COLUMNS]
    )
    staged.write.mode("overwrite").parquet(f"{target}/staged")
    # Only a complete load is registered.
    loaded_at = F.current_timestamp()
    batches.select(F.col("load_batch_id").alias("batch_id"), "source_file", loaded_at.alias("loaded_at")).write.mode(
        "overwrite"
    ).parquet(f"{target}/load_batches")
    return spark.read.parquet(f"{target}/staged")


def staged_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export files into one typed staging table with file lineage and one batch per file."""
    records = export_records(spark, folder, "export_files")
    return load_files(spark, records, work_path(spark, "staged_files"))


def upload_intake(spark: SparkSession, folder: str, target: str | None = None, upload: str = "first") -> DataFrame:
    """Stage the good records of newly uploaded export files; returns a row per problem of the records set aside.

    The staging table, quarantine and load batches grow below ``target`` with every upload.
    """
    intake = UploadIntake(spark, target or work_path(spark, "intake"))
    if not intake.complete(upload):
        intake.take_in(export_records(spark, folder, "uploaded_files"), upload)
    problems = intake.read("quarantine").where(F.col("upload") == upload)
    return problems.select("source_file", "row_no", F.inline("problems"))


def csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the export files as text named by its own file's header, numbered per file."""
    records = empty_as_null(export_records(spark, folder, "export_files"))
    return records.select(*EXPORT_NAMES, "source_file", "row_no")


def files_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one keyed JSON message per CSV record to a topic stand-in folder; returns what was published."""
    messages = files_as_messages(export_records(spark, folder, "export_files"))
    target = work_path(spark, "topic_export_messages")
    publish_messages(messages, folder=target)
    return spark.read.parquet(target)
