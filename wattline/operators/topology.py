"""The site -> panel -> device -> channel topology and the panel tree.

Reports reach a reading's context by joining channel, device and panel (and
the panel's area or site).  Every join is inner, so a link that is NULL or
names no row drops the reading, and each report joins only as deep as it
needs.  The dimension chain is joined first and the fact table once, after it
has been reduced to one row per channel wherever the report allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir


def channel_devices(channels: DataFrame, devices: DataFrame) -> DataFrame:
    """channel_id -> device columns (inner)."""
    return channels.join(devices, "device_id")


def channel_panels(channels: DataFrame, devices: DataFrame, panels: DataFrame) -> DataFrame:
    """channel_id, channel, phase, device_id, device, panel_id, panel, site_id, area_id."""
    c = channels.select("channel_id", "device_id", "phase", "channel")
    d = devices.select("device_id", "device", "panel_id")
    p = panels.select("panel_id", "panel", "site_id", "area_id")
    return c.join(d, "device_id").join(p, "panel_id")


def channel_areas(channels: DataFrame, devices: DataFrame, panels: DataFrame,
                  areas: DataFrame) -> DataFrame:
    """Channels that reach an area through device and panel (panel's area)."""
    a = areas.select("area_id", "area")
    return channel_panels(channels, devices, panels).join(a, "area_id")


def channel_sites(channels: DataFrame, devices: DataFrame, panels: DataFrame,
                  sites: DataFrame) -> DataFrame:
    """Channels that reach a site through device and panel (panel's site)."""
    s = sites.select("site_id", "site")
    return channel_panels(channels, devices, panels).join(s, "site_id")


def _ancestor_walk(panels: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """Walk from every panel up its parent links until a root or a repeat.

    Returns panel_id, chain (ancestors nearest first), ended ('root' when the
    last ancestor has no valid parent, 'self' when the walk came back to the
    panel itself, 'loop' when it entered a cycle the panel is not part of).
    One join and one job per level of the tree.  Each level is cached, and
    every few levels the state is checkpointed to the shared checkpoint
    folder, so the lineage stays short however deep the tree.
    """
    spark = panels.sparkSession
    checkpoint_dir(spark)
    ids = panels.select("panel_id").where(F.col("panel_id").isNotNull()).distinct()
    up = (panels.select(F.col("panel_id").alias("_child"),
                        F.col("parent_panel_id").alias("_parent"))
          .where(F.col("_child").isNotNull() & F.col("_parent").isNotNull())
          .join(ids.withColumnRenamed("panel_id", "_parent"), "_parent", "left_semi")
          .dropDuplicates(["_child"]))
    state = ids.select("panel_id", F.col("panel_id").alias("_head"),
                       F.array().cast("array<bigint>").alias("chain"),
                       F.lit(None).cast("string").alias("ended"))
    cached = []
    level = 0
    while True:
        # Finished panels stay in the join: a union would add its partitions at every level.
        step = state.join(up, F.col("ended").isNull() & (F.col("_head") == F.col("_child")), "left")
        parent = F.col("_parent")
        ended = (F.when(F.col("ended").isNotNull(), F.col("ended"))
                 .when(parent.isNull(), F.lit("root"))
                 .when(parent == F.col("panel_id"), F.lit("self"))
                 .when(F.array_contains("chain", parent), F.lit("loop")))
        state = step.select(
            "panel_id",
            F.when(ended.isNull(), parent).otherwise(F.col("_head")).alias("_head"),
            F.when(ended.isNull(), F.concat("chain", F.array(parent)))
            .otherwise(F.col("chain")).alias("chain"),
            ended.alias("ended"))
        level += 1
        if level % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
        else:
            state = state.persist()
            cached.append(state)
        if state.where(F.col("ended").isNull()).isEmpty():
            break
    # The last level is cached or checkpointed already, and its lineage goes
    # back at most ``checkpoint_every`` levels; earlier caches can go.
    for df in cached:
        if df is not state:
            df.unpersist()
    return state.select("panel_id", "chain", "ended")


def panel_hierarchy(panels: DataFrame) -> DataFrame:
    """Each panel's root, depth and path from the root.

    Roots are panels whose parent is NULL or names no panel (depth 0).  A
    child has its parent's root and depth + 1; ``path`` is the ids from the
    root down to the panel joined by '/'.  Panels in or below a cycle are never
    reached from a root and get NULL root, depth and path.
    """
    walk = _ancestor_walk(panels)
    reached = F.col("ended") == "root"
    lineage = F.reverse(F.concat(F.array(F.col("panel_id")), F.col("chain")))
    return walk.select(
        "panel_id",
        F.when(reached, F.when(F.size("chain") > 0, F.try_element_at("chain", F.lit(-1)))
               .otherwise(F.col("panel_id")))
        .alias("root_panel_id"),
        F.when(reached, F.size("chain")).cast("int").alias("depth"),
        F.when(reached, F.array_join(lineage.cast("array<string>"), "/")).alias("path"),
    )


def panel_ancestors(panels: DataFrame) -> DataFrame:
    """(panel_id, ancestor_id) pairs along which energy rolls up, self included.

    A panel in a cycle rolls up to itself only and is nobody's descendant, so
    a chain is cut before the first ancestor that lies in a cycle.
    """
    walk = _ancestor_walk(panels)
    in_cycle = walk.where(F.col("ended") == "self").select(
        F.col("panel_id").alias("ancestor_id"), F.lit(True).alias("_cyc"))
    steps = walk.where(F.col("ended") != "self").select(
        "panel_id", F.posexplode("chain").alias("_pos", "ancestor_id"))
    flagged = steps.join(in_cycle, "ancestor_id", "left")
    cut = flagged.groupBy("panel_id").agg(
        F.min(F.when(F.col("_cyc"), F.col("_pos"))).alias("_cut"))
    kept = (flagged.join(cut, "panel_id", "left")
            .where(F.col("_cut").isNull() | (F.col("_pos") < F.col("_cut")))
            .select("panel_id", "ancestor_id"))
    selves = walk.select("panel_id", F.col("panel_id").alias("ancestor_id"))
    return selves.unionByName(kept)


def delete_panels(panels: DataFrame, devices: DataFrame, goals: DataFrame,
                  requested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requested panels, refusing those a device or goal still uses.

    ``requested`` has a ``panel_id`` column.  Returns the resulting panels
    table (deleted panels gone, children's ``parent_panel_id`` cleared where it
    named a deleted panel) and the blocked panel ids.
    """
    req = requested.select("panel_id").where(F.col("panel_id").isNotNull()).distinct()
    users = (devices.select("panel_id").unionByName(goals.select("panel_id"))
             .where(F.col("panel_id").isNotNull()))
    blocked = req.join(users, "panel_id", "left_semi")
    deleted = req.join(blocked, "panel_id", "left_anti")
    kept = panels.join(deleted, "panel_id", "left_anti")
    gone = deleted.select(F.col("panel_id").alias("_gone"))
    result = (kept.join(gone, kept["parent_panel_id"] == gone["_gone"], "left")
              .withColumn("parent_panel_id",
                          F.when(F.col("_gone").isNull(), F.col("parent_panel_id")))
              .drop("_gone")
              .select(panels.columns))
    return result, blocked
