"""Delivery times of vehicle types under equal conditions.

Vehicles serve different distances, weather and traffic, so their plain means don't compare.
Here two types are compared only within groups of orders with the same conditions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans.layers import DeliveryLayers, layers_sql

CONDITIONS = ["weather", "traffic_level", "time_of_day", "km"]


def like_for_like(orders: DataFrame, stage) -> DataFrame:
    """Per two vehicle types that share a group: plain and adjusted difference of their mean delivery times.

    A group is a combination of weather, traffic, time of day (NULL is a value) and whole kilometres.
    The adjusted difference averages those within the groups; a group with m and n orders weighs
    m n / (m + n), which gives the mean the least variance. Orders are summed for each group and type
    before types meet, so what is joined doesn't grow with the orders.
    """
    known = orders.dropna(subset=["vehicle_type", "distance_km", "delivery_time_min"])
    sums = stage("vehicle_groups", known.withColumn("km", F.floor("distance_km")).groupBy(*CONDITIONS, "vehicle_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delivery_time_min").alias("minutes")))
    a, b = sums.alias("a"), sums.alias("b")
    same = reduce(and_, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in CONDITIONS])
    pairs = a.join(b, same & (F.col("a.vehicle_type") < F.col("b.vehicle_type")))
    weight = F.col("a.n") * F.col("b.n") / (F.col("a.n") + F.col("b.n"))
    difference = F.col("b.minutes") / F.col("b.n") - F.col("a.minutes") / F.col("a.n")
    return pairs.groupBy(F.col("a.vehicle_type").alias("vehicle_a"), F.col("b.vehicle_type").alias("vehicle_b")).agg(
        F.count(F.lit(1)).alias("shared_groups"), F.sum("a.n").alias("orders_a"), F.sum("b.n").alias("orders_b"),
        (F.sum("b.minutes") / F.sum("b.n") - F.sum("a.minutes") / F.sum("a.n")).alias("raw_difference_min"),
        (F.sum(weight * difference) / F.sum(weight)).alias("adjusted_difference_min"))


def run_vehicle_like_for_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two vehicle types of the silver orders, outliers included."""
    lay = DeliveryLayers(spark, tables_dir)
    return like_for_like(lay.silver_orders_core, lay.warehouse.stage)


VEHICLE_LIKE_FOR_LIKE_SQL = layers_sql("""
SELECT a.vehicle_type AS vehicle_a, b.vehicle_type AS vehicle_b, count(DISTINCT a.conditions) AS shared_groups,
       sum(a.share) AS orders_a, sum(b.share) AS orders_b,
       sum(b.minutes) / sum(b.share) - sum(a.minutes) / sum(a.share) AS raw_difference_min,
       sum(a.share * b.share / (a.share + b.share) * (b.minutes / b.share - a.minutes / a.share))
         / sum(a.share * b.share / (a.share + b.share)) AS adjusted_difference_min
FROM vehicle_groups a JOIN vehicle_groups b ON a.conditions = b.conditions AND a.vehicle_type < b.vehicle_type
GROUP BY ALL""").replace("\nSELECT a.vehicle_type AS vehicle_a", """,
vehicle_groups AS (
  SELECT concat_ws('|', coalesce('=' || weather, ''), coalesce('=' || traffic_level, ''),
                   coalesce('=' || time_of_day, ''), floor(distance_km)) AS conditions,
         vehicle_type, count(*) AS share, sum(delivery_time_min) AS minutes
  FROM silver_core WHERE vehicle_type IS NOT NULL AND distance_km IS NOT NULL AND delivery_time_min IS NOT NULL
  GROUP BY ALL)
SELECT a.vehicle_type AS vehicle_a""", 1)
