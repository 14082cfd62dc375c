"""Gold layer: a star schema (order fact, restaurant and date dimensions) and a daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.columns import date_key, day_name, is_weekend, round_half_up
from tiffin.schemas import DAILY_SUMMARY_COLUMNS, DIM_RESTAURANT_COLUMNS, FACT_COLUMNS


def dim_restaurant(silver_restaurants: DataFrame) -> DataFrame:
    """The restaurant dimension: silver restaurants without lineage, nine columns."""
    return silver_restaurants.select(*DIM_RESTAURANT_COLUMNS)


def dim_date(silver_orders: DataFrame) -> DataFrame:
    """Distinct observed order dates with key, weekday name, month and weekend flag.

    Gaps between dates are not filled. The distinct runs as a partial
    aggregate per partition, so only one row per date per task is shuffled.
    """
    dates = silver_orders.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return dates.select(
        "order_date",
        date_key("order_date").alias("date_key"),
        day_name("order_date").alias("day_name"),
        F.month("order_date").alias("month"),
        is_weekend("order_date").alias("is_weekend"))


def fact_orders(silver_orders: DataFrame, silver_restaurants: DataFrame,
                silver_reviews: DataFrame, one_review_per_order: bool = False) -> DataFrame:
    """Each silver order with its restaurant's city and cuisine and its review label.

    Both joins are left joins on the key, so an order without restaurant or
    review keeps NULLs there, and an order with two reviews gives two rows
    (set ``one_review_per_order`` to keep only its highest review_id). The
    restaurant side is a dimension and is broadcast by the planner when its
    measured size is under the broadcast threshold; reviews grow with orders,
    so that join is left to a shuffle (with adaptive skew splitting).
    """
    reviews = silver_reviews.select("order_id", "liked", "review_id")
    if one_review_per_order:
        reviews = (reviews.groupBy("order_id")
                   .agg(F.max(F.struct("review_id", "liked")).alias("_r"))
                   .select("order_id", F.col("_r.liked").alias("liked")))
    else:
        reviews = reviews.select("order_id", "liked")
    # Reviews first, while rows still lie by order_id after the dedup.
    return labelled_fact(silver_orders.join(reviews, "order_id", "left"), silver_restaurants)


def labelled_fact(labelled_orders: DataFrame, silver_restaurants: DataFrame) -> DataFrame:
    """The order fact from orders that already carry the label of their review (``liked``)."""
    restaurants = silver_restaurants.select("restaurant_id", "city", "cuisine")
    return (labelled_orders.join(restaurants, "restaurant_id", "left")
            .withColumn("date_key", date_key("order_date")).select(*FACT_COLUMNS))


def label_orders(orders: DataFrame, silver_reviews: DataFrame) -> DataFrame:
    """Orders with the label of their review (``liked``) and its number among the order's reviews.

    An order with several reviews has a row for each, one without a review a single row
    whose ``_review_no`` is NULL. So the rows numbered 1 or NULL are the orders themselves.
    """
    number = F.row_number().over(Window.partitionBy("order_id").orderBy("review_id"))
    labels = silver_reviews.where(F.col("order_id").isNotNull()).select("order_id", "liked", number.alias("_review_no"))
    return orders.join(labels, "order_id", "left")


def summary_measures(rows_name: str = "total_orders") -> list:
    """Row count, rounded mean delivery time and distance, and rounded percent liked."""
    return [
        F.count(F.lit(1)).alias(rows_name),
        round_half_up(F.avg("delivery_time_min"), 1).alias("avg_delivery_time_min"),
        round_half_up(F.avg("distance_km"), 1).alias("avg_distance_km"),
        round_half_up(F.avg("liked") * 100, 1).alias("pct_liked"),
    ]


def daily_summary(fact: DataFrame) -> DataFrame:
    """Per date_key (NULL is one day): orders, mean delivery time and distance, percent liked.

    Means ignore NULLs and include outliers; all three are rounded half up to
    one decimal. Rows are sorted by date_key.
    """
    return (fact.groupBy("date_key").agg(*summary_measures())
            .select(*DAILY_SUMMARY_COLUMNS)
            .orderBy(F.col("date_key").asc_nulls_first()))
