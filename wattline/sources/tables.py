"""Table scans and sinks under the fixed schemas.

Tables are Parquet folders.  Reads never infer a schema: a file missing a
column yields NULL in it, and a file whose column has another type fails the
scan instead of being cast silently.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.operators.keyed import apply_defaults
from wattline.schemas import DEFAULTS, SCHEMAS


def table_path(base: str, table: str) -> str:
    """Where a table lives under a folder of tables (``<base>/<table>.parquet``)."""
    return os.path.join(base, f"{table}.parquet")


def file_schema(spark: SparkSession, path: str, table: str) -> StructType:
    """The merged schema of all files of a table, checked against the declared one.

    Raises where a file's column has another type than declared, also one that
    Spark would convert silently, such as a 32-bit id or a zoned timestamp.
    """
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    declared = {f.name: f.dataType for f in SCHEMAS[table]}
    other = [f"{f.name} is {f.dataType.simpleString()}, not {declared[f.name].simpleString()}"
             for f in found if f.name in declared and f.dataType != declared[f.name]]
    if other:
        raise ValueError(f"{path} does not fit the {table} table: {'; '.join(other)}")
    return found


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan ``path`` under the declared schema of ``table``.

    A column of another type in any file is an error; one that a file lacks
    reads as NULL.
    """
    file_schema(spark, path, table)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def present_columns(spark: SparkSession, path: str, table: str) -> list[str]:
    """Columns of ``table`` that the files hold.

    A missing column may take a default, and that is decided for all files at
    once.  So a load is refused when only some files have such a column.
    """
    found = [c for c in file_schema(spark, path, table).fieldNames() if c in SCHEMAS[table].fieldNames()]
    filled = [c for c in found if c in DEFAULTS.get(table, {})]
    if filled:
        # A file without a column reads as all NULL, so only such files can lack it.
        rows = spark.read.schema(SCHEMAS[table]).parquet(path)
        held = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in filled])
        for c in filled:
            for r in held.where(F.col(c) == 0).select("file").toLocalIterator():
                if c not in spark.read.parquet(r["file"]).columns:
                    raise ValueError(f"{r['file']} has no column {c}, which other files of {path} have")
    return found


def load_tables(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several accepted tables from a folder of ``<name>.parquet`` tables.

    Types are those declared; :func:`read_table` also checks every file.
    """
    return {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(base, n)) for n in names}


def load_rows(spark: SparkSession, table: str, rows: Sequence, columns: Sequence[str],
              as_of: _dt.datetime | None = None) -> DataFrame:
    """Literal rows for a subset of a table's columns, omitted columns filled.

    Omitted columns take their defaults (see :func:`apply_defaults`); an
    explicit ``None`` in a supplied column stays NULL.
    """
    full = SCHEMAS[table]
    df = spark.createDataFrame(list(rows), StructType([full[c] for c in columns]))
    return apply_defaults(df, table, as_of)


def append_rows(df: DataFrame, path: str, table: str | None = None) -> None:
    """Append a result to an existing table; old files are never rewritten."""
    if table is not None:
        df = df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]])
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a table.  With partitions and overwrite, only the partitions
    present in ``df`` are replaced (dynamic partition overwrite)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_by_day(df: DataFrame, path: str, key: str = "channel_id",
                 replace: str = "static") -> None:
    """Write a table that has a ``day`` column as one folder per day.

    Range partitioning on (day, key) gives each task a contiguous run of days
    and keys, so a task writes into one or two day folders rather than a small
    file into every folder, and rows are sorted by key inside each file so
    min/max statistics skip row groups on key lookups.  ``replace`` is
    ``"static"`` (the whole table is replaced) or ``"dynamic"`` (only the days
    present in ``df`` are).
    """
    (df.repartitionByRange("day", key)
       .sortWithinPartitions("day", key)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", replace)
       .partitionBy("day")
       .parquet(path))


def write_clustered(df: DataFrame, path: str, ts: str = "ts", key: str = "channel_id") -> None:
    """Lay readings out for time and channel lookups.

    Files are partitioned by the date of ``ts`` (so day filters prune whole
    folders) and rows inside each file are sorted by channel then time, so
    Parquet min/max statistics skip row groups on channel lookups.  Range
    partitioning on (day, channel, ts) gives every task a contiguous slice,
    so a busy day or a busy channel is written by several tasks, not one.
    """
    out = df.withColumn("day", F.to_date(F.col(ts)))
    (out.repartitionByRange("day", key, ts)
        .sortWithinPartitions("day", key, ts)
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path))
