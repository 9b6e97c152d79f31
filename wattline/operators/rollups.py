"""Daily channel energy rolled up to panels, sites and the panel tree.

Inputs are the daily energy table in exact form (``channel_id, day,
kwh_dec``), which is small next to the readings: one row per channel and day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import exact, round_ratio, to_double
from wattline.operators.topology import channel_panels, panel_ancestors


def panel_day_energy(daily: DataFrame, channels: DataFrame, devices: DataFrame,
                     panels: DataFrame) -> DataFrame:
    """``panel_id, site_id, area_id, day, kwh_dec`` summed over the panel's channels."""
    links = channel_panels(channels, devices, panels).select(
        "channel_id", "panel_id", "site_id", "area_id")
    return (daily.join(links, "channel_id")
            .groupBy("panel_id", "site_id", "area_id", "day")
            .agg(F.sum("kwh_dec").alias("kwh_dec")))


def site_day_energy(daily: DataFrame, channels: DataFrame, devices: DataFrame,
                    panels: DataFrame) -> DataFrame:
    """``site_id, day, kwh_dec`` over channels whose panel has that site."""
    return (panel_day_energy(daily, channels, devices, panels)
            .where(F.col("site_id").isNotNull())
            .groupBy("site_id", "day").agg(F.sum("kwh_dec").alias("kwh_dec")))


def panel_tree_energy(daily: DataFrame, channels: DataFrame, devices: DataFrame,
                      panels: DataFrame) -> DataFrame:
    """Each panel's own daily kWh and that of its whole subtree.

    One row per (panel, day) where the panel or a descendant has energy.  The
    subtree is the panel plus every descendant once, following parent links;
    panels in a cycle count only their own energy and are nobody's
    descendant.  Each panel's own energy is sent to each of its ancestors (the
    ancestor list comes from the tree walk and is as long as the tree is deep),
    so no key is larger than the panel count times the days.
    """
    own = (panel_day_energy(daily, channels, devices, panels)
           .groupBy("panel_id", "day").agg(F.sum("kwh_dec").alias("own")))
    # The ancestor pairs hold each panel once with itself, so one aggregate
    # gives both figures and the daily energy is derived only once.
    anc = panel_ancestors(panels)
    is_self = F.col("panel_id") == F.col("ancestor_id")
    out = (own.join(anc, "panel_id")
           .groupBy(F.col("ancestor_id").alias("panel_id"), "day")
           .agg(F.sum("own").alias("subtree"), F.sum(F.when(is_self, F.col("own"))).alias("own")))
    return out.select(
        "panel_id", "day",
        to_double(F.round(F.coalesce("own", F.lit(0).cast("decimal(38,3)")), 3)).alias("own_kwh"),
        to_double(F.round("subtree", 3)).alias("subtree_kwh"),
    )


def panel_net_energy(daily: DataFrame, channels: DataFrame, devices: DataFrame,
                     panels: DataFrame) -> DataFrame:
    """Each metered panel's own daily kWh less that of the panels it feeds.

    Where a child panel's supply runs through its parent's meters (meters
    wired in series), the parent's meters also see the child's load; the
    difference is what the parent's own circuits used.  Children are panels
    whose ``parent_panel_id`` names this panel (a panel naming itself is not
    its own child).  One row per (panel, day) where the panel's own channels
    have energy; ``children_kwh`` is 0 when no child metered anything that
    day.  A negative ``net_kwh`` points at meters that are not in series or
    at a metering fault.
    """
    own = (panel_day_energy(daily, channels, devices, panels)
           .groupBy("panel_id", "day").agg(F.sum("kwh_dec").alias("own")))
    feeds = (panels.select("panel_id", F.col("parent_panel_id").alias("_parent"))
             .where(F.col("_parent").isNotNull() & (F.col("_parent") != F.col("panel_id"))))
    # Each panel-day counts once as its panel's own energy and once as child
    # energy of its parent, so one aggregate gives both and the daily energy
    # is derived only once.
    roles = F.array(F.struct(F.col("panel_id").alias("_to"), F.lit(True).alias("_own")),
                    F.struct(F.col("_parent").alias("_to"), F.lit(False).alias("_own")))
    out = (own.join(feeds, "panel_id", "left")
           .select(F.explode(roles).alias("_r"), "day", "own")
           .where(F.col("_r._to").isNotNull())
           .groupBy(F.col("_r._to").alias("panel_id"), "day")
           .agg(F.sum(F.when(F.col("_r._own"), F.col("own"))).alias("own"),
                F.sum(F.when(~F.col("_r._own"), F.col("own"))).alias("children"),
                F.max(F.col("_r._own")).alias("_metered"))
           .where(F.col("_metered")))
    zero = F.lit(0).cast("decimal(38,3)")
    return out.select(
        "panel_id", "day",
        to_double(F.round("own", 3)).alias("own_kwh"),
        to_double(F.round(F.coalesce("children", zero), 3)).alias("children_kwh"),
        to_double(F.round(F.col("own") - F.coalesce("children", zero), 3)).alias("net_kwh"),
    )


def unusual_energy_days(daily: DataFrame, channels: DataFrame, devices: DataFrame, panels: DataFrame,
                        high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Days on which a panel used far more or less than usual for it on that weekday.

    Usual is the median of the panel's own energy 7, 14, 21 and 28 days earlier; a day is judged
    only if it and these four have a value.  Returned are days above ``high`` or below ``low`` times the
    usual, compared exactly: ``panel_id, day, kwh, usual_kwh, change_pct`` (NULL when usual is 0).

    Each value is sent to the five days that it counts for, and the median of four is half of their sum
    without the largest and the smallest, so one hash aggregate does it all.
    """
    own = (panel_day_energy(daily, channels, devices, panels)
           .groupBy("panel_id", "day").agg(F.sum("kwh_dec").alias("_kwh")))
    weeks = F.explode(F.array(*[F.lit(7 * k) for k in range(5)]))
    sent = own.select("panel_id", "day", "_kwh", weeks.alias("_later")).withColumn("day", F.date_add("day", F.col("_later")))
    earlier = F.when(F.col("_later") > 0, F.col("_kwh"))
    judged = (sent.groupBy("panel_id", "day")
              .agg(F.max(F.when(F.col("_later") == 0, F.col("_kwh"))).alias("_own"), F.count(earlier).alias("_weeks"),
                   (F.sum(earlier) - F.min(earlier) - F.max(earlier)).cast("decimal(28,3)").alias("_twice"))
              .where(F.col("_own").isNotNull() & (F.col("_weeks") == 4)))
    twice_own = (F.col("_own") * 2).cast("decimal(28,3)")
    return (judged.where((twice_own > exact(high) * F.col("_twice")) | (twice_own < exact(low) * F.col("_twice")))
            .select("panel_id", "day", to_double("_own").alias("kwh"),
                    to_double(round_ratio(F.col("_twice"), F.lit(Decimal(2)), 3, scale=6)).alias("usual_kwh"),
                    to_double(round_ratio((twice_own - F.col("_twice")) * F.lit(Decimal(100)), F.col("_twice"), 1, scale=6))
                    .alias("change_pct")))
