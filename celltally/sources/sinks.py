"""Sinks: Parquet folders, catalog tables and published models.

Writes go through Spark's writers, which commit a folder atomically per job
(``_SUCCESS`` marks a complete output), so a half-written folder left by a
lost job is never mistaken for a finished one.

Tables and views are replaced by writing their rows to a new folder first and then
pointing the name at it. A write that fails leaves the old rows in place, and so do
readers that are still at work; folders of earlier versions are not removed.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from celltally.sources import storage

LOG = logging.getLogger(__name__)

# Row-group ceiling of the Parquet copies, in rows.
PARQUET_ROW_GROUP_ROWS = 100_000
# Spark sizes Parquet row groups in bytes; the row-count limit below caps
# them in rows as well, whatever the row width.
PARQUET_BLOCK_BYTES = 32 * 1024 * 1024

VIEW = "view"
TABLE = "table"


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write zstd-compressed Parquet with row groups of at most 100,000 rows.
    Returns how many rows were written, counted on the way."""
    written = Observation()
    (
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.block.size", PARQUET_BLOCK_BYTES)
        .option("parquet.block.row.count.limit", PARQUET_ROW_GROUP_ROWS)
        .parquet(path)
    )
    return written.get["rows"]


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output with at least one row.
    Without columns, only the row counts in the file footers are read."""
    return storage.exists(path + "/_SUCCESS") and storage.has_data_files(path) and not spark.read.parquet(path).select().isEmpty()


def write_if_absent(df: DataFrame, path: str, refresh: bool = False) -> bool:
    """Write ``df`` as Parquet at ``path`` unless a complete non-empty output
    is already there and ``refresh`` is false. Returns whether it wrote.

    Reuse is decided by existence, not freshness: pass ``refresh=True`` to
    rebuild from newer inputs. A folder without ``_SUCCESS`` (an interrupted
    write) counts as absent and is overwritten.
    """
    if not refresh and is_complete_output(df.sparkSession, path):
        return False
    parquet_sink(df, path)
    return True


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def unpublish(spark: SparkSession, name: str, keep: str | None = None) -> None:
    """Drop the table or view ``name`` unless it is of the kind ``keep``. Stored rows stay."""
    if spark.catalog.tableExists(name):
        kind = VIEW if spark.catalog.getTable(name).tableType == "VIEW" else TABLE
        if kind != keep:
            spark.sql(f"DROP {kind.upper()} {name}")


def point_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Let the table ``name`` stand for the Parquet files in ``folder``. With the same
    columns as before this is one change in the catalog."""
    unpublish(spark, name, keep=TABLE)
    place = folder.replace("'", "\\'")
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    else:
        unpublish(spark, name)
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{place}'")
    return spark.table(name)


def new_version(df: DataFrame, name: str, location: str) -> str:
    """Write the rows to a new folder under ``location``. By name, later folders come last."""
    folder = storage.join(location, f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
    LOG.info("%s: %d rows loaded", name, parquet_sink(df, folder, mode="errorifexists"))
    return folder


def table_replace(df: DataFrame, table: str, location: str, database: str | None = None) -> DataFrame:
    """Replace a catalog table whole with the rows of ``df``, creating its
    database when absent; the table's files live under ``location``. Returns
    the table read back by name."""
    spark = df.sparkSession
    if database:
        ensure_database(spark, database)
    # By its full name, or a temporary view of that name would be read back.
    name = qualified(database or spark.catalog.currentDatabase(), table)
    return point_table(spark, name, new_version(df, name, location))


def replace_parts(df: DataFrame, table: str, column: str, location: str, database: str | None = None, anew: bool = False) -> DataFrame:
    """Replace those parts of a table, partitioned by the integer ``column``, that ``df`` has rows of.

    The rows go to a new folder first; then each part is pointed at its place there, so the
    files of all other parts stay as they are. With ``anew``, or without such a table, ``df`` becomes
    the whole table. The column comes last in the table, as Spark keeps partition columns.
    """
    spark = df.sparkSession
    if database:
        ensure_database(spark, database)
    name = qualified(database or spark.catalog.currentDatabase(), table)
    folder = storage.join(location, uuid.uuid4().hex)
    df.hint("rebalance", column).write.partitionBy(column).option("compression", "zstd").parquet(folder)
    parts = [r[0] for r in df.sparkSession.read.schema(df.schema).parquet(folder).select(column).distinct().collect()]
    if anew or not spark.catalog.tableExists(name):
        unpublish(spark, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        place = folder.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{place}'")
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for part in sorted(parts):
        place = storage.join(folder, f"{column}={part}").replace("'", "\\'")
        which = f"PARTITION (`{column}` = {part})"
        change = f"{which} SET LOCATION" if f"{column}={part}" in known else f"ADD {which} LOCATION"
        spark.sql(f"ALTER TABLE {name} {change} '{place}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def parquet_load(spark: SparkSession, path: str, table: str, location: str, database: str | None = None) -> DataFrame:
    """Load a Parquet folder into a catalog table, replacing any earlier one."""
    return table_replace(spark.read.parquet(path), table, location, database)


def materialize(df: DataFrame, name: str, kind: str, location: str) -> DataFrame:
    """Publish a model under ``name`` for every session on this catalog, as a table
    or as a view of its stored rows under ``location``."""
    if kind not in (VIEW, TABLE):
        raise ValueError(f"unknown kind {kind!r}")
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    if kind == TABLE:
        return table_replace(df, name, location)
    full = qualified(spark.catalog.currentDatabase(), name)
    folder = new_version(df, full, location)
    unpublish(spark, full, keep=VIEW)
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{folder}`")
    return spark.table(full)
