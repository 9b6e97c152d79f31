"""Keyed table maintenance on plain Parquet: defaults, ids, insert and upsert.

Parquet tables cannot be updated in place, so these return the new table as
a DataFrame; the caller writes it to a new location.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timefn import ts_literal
from wattline.schemas import DEFAULTS, SCHEMAS
from wattline.session import checkpoint_dir


def apply_defaults(df: DataFrame, table: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Fill columns the input omits, in the table's column order.

    Omitted columns take their default (valid and active true, resolved false,
    audit times ``as_of``, the load time when not given) or NULL if they have
    none.  A column present in the input keeps its values, NULLs included.
    """
    now = ts_literal(as_of) if as_of is not None else F.localtimestamp()
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[table]:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        if default == "now":
            value = now
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(cols)


def insert_if_absent(target: DataFrame, new: DataFrame, keys: Sequence[str],
                     nulls_match: bool = False) -> DataFrame:
    """Add rows whose key is unseen; an existing row always wins.

    Among new rows sharing a key one is kept.  Rows with a NULL key part never
    conflict and are all inserted, unless ``nulls_match`` makes NULL a key value
    like any other, so that a rerun with the same rows changes nothing for them
    either.
    """
    keys = list(keys)
    new = new.select(target.columns)
    if nulls_match:
        stored = target.select([F.col(k).alias(f"_stored_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
        return target.unionByName(new.dropDuplicates(keys).join(stored, same, "left_anti"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    keyed = new.filter(~has_null).dropDuplicates(keys)
    unseen = keyed.join(target.select(keys), on=keys, how="left_anti")
    return target.unionByName(unseen).unionByName(new.filter(has_null))


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
           order_by: str) -> DataFrame:
    """One row per key from both inputs: the later ``order_by`` wins, and the
    incoming row wins ties.

    Implemented as an aggregate (``max`` of an ordered struct per key) rather
    than a window, so it combines map-side and never sorts a whole key group.
    """
    keys = list(keys)
    cols = target.columns
    incoming = incoming.select(cols)
    rest = [c for c in cols if c not in keys]
    tagged = (target.withColumn("_src", F.lit(0))
              .unionByName(incoming.withColumn("_src", F.lit(1))))
    best = tagged.groupBy(keys).agg(
        F.max(F.struct(F.col(order_by).alias("_o"), F.col("_src"),
                       *[F.col(c) for c in rest])).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(cols)


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int = 1,
               id_col: str = "new_id") -> DataFrame:
    """Number rows consecutively in ``order_by`` order, from ``start``.

    The rows are range-partitioned and sorted (balanced, no single-task
    window), the sorted layout is checkpointed so every later read sees the
    same partitions, and each row's id is its partition's offset plus its
    position inside the partition.  Only one row per partition reaches the
    offset computation.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = list(order_by)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition: the size is bounded by the partition count.
    numbered = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + local)
    return numbered.drop("_pid", "_pos", "_off")


def time_grid(keys: DataFrame, start, stop, step_minutes: int = 30,
              tick_col: str = "tick") -> DataFrame:
    """Every key at every tick ``start + k*step <= stop`` (both ends inclusive).

    Each key row generates its own ticks, so the grid is built where the keys
    already are, without a join.
    """
    ticks = F.sequence(ts_literal(start), ts_literal(stop),
                       F.make_dt_interval(mins=F.lit(step_minutes)))
    key_cols = keys.columns
    return keys.select(*key_cols, F.explode(ticks).alias(tick_col))

