"""Where intermediate tables live and how lineage is cut.

Intermediates go to the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

# Tables written by ``stored`` in this run: folder -> session, and DataFrame -> folder.
_kept: dict[str, SparkSession] = {}
_folders: dict[int, tuple[weakref.ref, str]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimforge-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for tables written by one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/dimforge-work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation. ``discard`` removes the table; what is left goes when the
    program ends.
    """
    return stored_in_parts([df], name)


def stored_in_parts(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Like ``stored``, for the rows of several tables with the same columns, computed one after another."""
    path = None
    for part in parts:
        path = path or work_path(part.sparkSession, name)
        part.write.mode("append").parquet(path)
    spark = part.sparkSession
    table = spark.read.schema(part.schema).parquet(path)
    _kept[path] = spark
    _folders[id(table)] = (weakref.ref(table), path)
    return table


def stored_in_buckets(df: DataFrame, column: str, buckets: int, name: str) -> DataFrame:
    """Like ``stored``, in ``buckets`` by a hash of ``column``: tables with as many buckets join on it without a shuffle."""
    spark = df.sparkSession
    table, path = f"{name}_{uuid.uuid4().hex}", work_path(spark, name)
    writer = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
    writer.option("path", path).saveAsTable(table)
    rows = spark.table(table)
    # The files stay; only the entry in the catalog goes.
    spark.sql(f"DROP TABLE {table}")
    _kept[path] = spark
    _folders[id(rows)] = (weakref.ref(rows), path)
    return rows


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` wrote and that no later step reads."""
    for table in tables:
        ref, path = _folders.pop(id(table), (None, None))
        if ref is not None and ref() is table and path in _kept:
            _remove(_kept.pop(path), path)


def finished(step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``step`` returns, then remove the tables that it stored on the way."""
    before = set(_kept)
    table = stored(step(), name)
    for path in set(_kept) - before - {_folders[id(table)][1]}:
        _remove(_kept.pop(path), path)
    return table


def exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``; a store that can't be reached is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@atexit.register
def _remove_the_rest() -> None:
    for path, spark in list(_kept.items()):
        if spark.sparkContext._jsc is not None:
            _remove(spark, path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
