"""How strongly the conditions of an order bear on its delivery time: a rank test for each condition.

The Kruskal-Wallis test compares the mean ranks of a condition's levels, so a few extreme
delivery times don't decide it. Orders are counted by delivery time first; ranks, ties
included, then follow from running counts over the distinct times, and no order is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.numbering import global_row_number
from tiffin.plans.layers import DeliveryLayers, layers_sql

CONDITIONS = ["weather", "traffic_level", "vehicle_type", "time_of_day", "city", "cuisine"]


def mean_ranks(counts: DataFrame, value: str, stage) -> DataFrame:
    """Add ``rank`` to rows (value, n): the mean of the places that its n equal values take in ascending order."""
    placed = global_row_number(counts, [F.col(value)], stage, running_sum="n", running_name="upto")
    return placed.select(value, "n", (F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))


def condition_effects(orders: DataFrame, value: str, conditions: list[str], stage) -> DataFrame:
    """Per condition: orders, levels, explained_share of the ranks' spread and h_statistic.

    Rows without a ``value`` take no part; NULL is a level. The share is NULL when no two
    values differ; a condition without orders has zero counts.
    """
    timed = orders.where(F.col(value).isNotNull())
    levels = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("level")) for c in conditions])
    # One row for each level and value: hot levels are summed before anything moves.
    counted = stage("level_counts", timed.select(value, F.inline(levels)).groupBy("condition", "level", value)
                    .agg(F.count(F.lit(1)).alias("n")))
    values = counted.where(F.col("condition") == conditions[0]).groupBy(value).agg(F.sum("n").alias("n"))
    ranks = stage("value_ranks", mean_ranks(values, value, stage))
    n = ranks.agg(F.sum("n")).first()[0] or 0
    middle = (n + 1) / 2
    spread = ranks.agg(F.sum(F.col("n") * (F.col("rank") - middle) ** 2)).first()[0] or 0.0
    by_level = (counted.join(ranks.select(value, "rank"), value).groupBy("condition", "level")
                .agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("rank") - middle)).alias("off")))
    found = by_level.groupBy("condition").agg(F.count(F.lit(1)).alias("levels"),
                                              F.sum(F.col("off") ** 2 / F.col("n")).alias("between"))
    every = orders.sparkSession.createDataFrame([(c,) for c in conditions], "condition string")
    share = F.when(F.lit(spread > 0), F.least(F.col("between") / F.lit(spread or 1.0), F.lit(1.0)))
    return (every.join(found, "condition", "left").withColumn("explained_share", share)
            .select("condition", F.lit(n).cast("long").alias("orders"), F.coalesce("levels", F.lit(0)).alias("levels"),
                    "explained_share", ((n - 1) * F.col("explained_share")).alias("h_statistic")))


def run_delivery_time_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather, traffic, vehicle type, time of day, city and cuisine against delivery time."""
    lay = DeliveryLayers(spark, tables_dir)
    places = lay.silver_restaurants.select("restaurant_id", "city", "cuisine")
    orders = lay.silver_orders_core.join(places, "restaurant_id", "left")
    return condition_effects(orders, "delivery_time_min", CONDITIONS, lay.warehouse.stage)


DELIVERY_TIME_FACTORS_SQL = layers_sql("""
SELECT condition, max(n) AS orders, count(*) AS levels,
       CASE WHEN max(spread) > 0 THEN sum(n_level * (level_rank - middle) ** 2) / max(spread) END AS explained_share,
       (max(n) - 1) * CASE WHEN max(spread) > 0 THEN sum(n_level * (level_rank - middle) ** 2) / max(spread) END AS h_statistic
FROM (SELECT condition, level, count(*) AS n_level, avg(r) AS level_rank, max(n) AS n, max((n + 1) / 2) AS middle,
             max(spread) AS spread
      FROM (SELECT *, sum((r - (n + 1) / 2) ** 2) OVER (PARTITION BY condition) AS spread
            FROM (SELECT *, rank() OVER (PARTITION BY condition ORDER BY delivery_time_min)
                          + (count(*) OVER (PARTITION BY condition, delivery_time_min) - 1) / 2 AS r,
                         count(*) OVER (PARTITION BY condition) AS n
                  FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS condition, {c} AS level, delivery_time_min FROM timed" for c in CONDITIONS) + """)))
      GROUP BY condition, level)
GROUP BY condition""").replace("\nSELECT condition, max(n)", """,
timed AS (SELECT o.*, r.city, r.cuisine FROM silver_core o
          LEFT JOIN silver_restaurants r ON r.restaurant_id = o.restaurant_id WHERE o.delivery_time_min IS NOT NULL)
SELECT condition, max(n)""", 1)
