"""wattline: electricity-metering analytics on Spark.

Sensor readings from building panels are turned into daily and weekly energy,
utility bills are split between the areas that used the energy, bills are
reconciled with meters and priced from tariffs, reduction goals are tracked,
safety alerts are raised, and quiet devices are reported.

Every operator is a plain function from DataFrames to a DataFrame.  Only the
jobs in :mod:`wattline.plans.jobs` and the runners in :mod:`wattline.streaming`
write anything.
"""

__version__ = "0.1.0"
