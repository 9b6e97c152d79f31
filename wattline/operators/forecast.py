"""Site energy of coming days from the site's past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import to_double
from wattline.functions.timefn import date_literal, date_period, ts_period
from wattline.operators.energy import daily_energy_integral
from wattline.operators.rollups import site_day_energy

#: A weekday's own median counts half once it rests on so many weeks.
HALF_TRUSTED_WEEKS = 8


def forecast_site_energy(readings: DataFrame, channels: DataFrame, devices: DataFrame, panels: DataFrame,
                         first_day, last_day) -> DataFrame:
    """Each site's kWh for every day of a period, both ends included, learned from the readings before it alone.

    The forecast lies between the site's median day and its median for that weekday, nearer to the
    latter the more such days there are.  Medians keep a single outage or fault from moving it.
    Sites without energy before the period are left out.  Returns ``site_id, day, predicted_kwh,
    actual_kwh``; the last is NULL for days on which the site has no energy (yet).
    """
    places = (channels, devices, panels)
    past = site_day_energy(daily_energy_integral(readings.where(ts_period("ts", (None, first_day)))), *places)
    past = past.select("site_id", F.dayofweek("day").alias("_weekday"), to_double("kwh_dec").alias("_kwh"))
    usual = past.groupBy("site_id").agg(F.median("_kwh").alias("_usual"))
    weekly = past.groupBy("site_id", "_weekday").agg(F.median("_kwh").alias("_own"), F.count("_kwh").alias("_weeks"))
    coming = usual.withColumn("day", F.explode(F.sequence(date_literal(first_day), date_literal(last_day)))).withColumn(
        "_weekday", F.dayofweek("day"))
    trust = F.col("_weeks") / (F.col("_weeks") + HALF_TRUSTED_WEEKS)
    predicted = F.col("_usual") + F.coalesce(trust * (F.col("_own") - F.col("_usual")), F.lit(0.0))
    after_last = F.date_add(date_literal(last_day), 1)
    actual = (site_day_energy(daily_energy_integral(readings), *places)
              .where(date_period("day", (first_day, after_last))).select("site_id", "day", to_double("kwh_dec").alias("actual_kwh")))
    return (coming.join(weekly, ["site_id", "_weekday"], "left").join(actual, ["site_id", "day"], "left")
            .select("site_id", "day", F.round(predicted, 3).alias("predicted_kwh"), "actual_kwh"))
