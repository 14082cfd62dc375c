"""Dashboard and analysis queries over the star schema and silver orders.

Every report is one aggregate (partial aggregation before the shuffle, so a
restaurant or day holding a large share of the orders is reduced inside each
map task) or a top-k (a per-partition top-k merged once). Means are rounded
half up to one decimal and never taken as a mean of means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.columns import date_of_key, day_name, is_weekend, round_half_up, seeded_hash
from tiffin.operators.numbering import global_row_number, seeded_sample
from tiffin.plans.gold import summary_measures
from tiffin.plans.layers import DeliveryLayers, layers_sql

DEFAULT_K = 10
SAMPLE_SEED = "sample_reviews"


def either_flag(a: str = "is_distance_outlier", b: str = "is_delivery_time_outlier"):
    """True when either outlier flag is true; a NULL flag counts as not true."""
    return F.coalesce(F.col(a), F.lit(False)) | F.coalesce(F.col(b), F.lit(False))


def _avg_delivery():
    return round_half_up(F.avg("delivery_time_min"), 1).alias("avg_delivery_time_min")


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k (top-k, then numbering k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---- builders over DataFrames -------------------------------------------------

def kpi_counters(fact: DataFrame) -> DataFrame:
    """Headline counters over the whole fact."""
    return fact.agg(*summary_measures())


def orders_per_day(summary: DataFrame) -> DataFrame:
    """Daily order trend with weekday names; the NULL date_key row drops out."""
    return (summary.where(F.col("date_key").isNotNull()).withColumn("order_date", date_of_key("date_key"))
            .select("order_date", "date_key", day_name("order_date").alias("day_name"),
                    is_weekend("order_date").alias("is_weekend"), "total_orders")
            .orderBy("order_date"))


def count_by(fact: DataFrame, column: str) -> DataFrame:
    return fact.groupBy(column).agg(F.count(F.lit(1)).alias("orders"))


def delivery_time_by(rows: DataFrame, column: str) -> DataFrame:
    """Order count and rounded mean delivery time per value of ``column`` (as stored)."""
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("orders"), _avg_delivery())


def top_rated_restaurants(dim: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    order = [F.col("aggregate_rating").desc_nulls_last(), F.col("votes").desc_nulls_last(),
             F.col("restaurant_id").asc()]
    return _ranked_top(dim, order, k).select(
        "rank", "restaurant_id", "name", "city", "cuisine", "aggregate_rating", "votes")


def most_ordered_restaurants(fact: DataFrame, dim: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    counts = (fact.where(F.col("restaurant_id").isNotNull())
              .groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders")))
    named = counts.join(dim.select("restaurant_id", "name", "city", "cuisine"), "restaurant_id")
    order = [F.col("orders").desc(), F.col("restaurant_id").asc()]
    return _ranked_top(named, order, k).select(
        "rank", "restaurant_id", "name", "city", "cuisine", "orders")


def outlier_orders(fact: DataFrame) -> DataFrame:
    return fact.where(either_flag()).select(
        "order_id", "restaurant_id", "date_key", "city", "distance_km", "delivery_time_min",
        "is_distance_outlier", "is_delivery_time_outlier")


def sample_reviews(reviews: DataFrame, k: int = DEFAULT_K, seed: str = SAMPLE_SEED) -> DataFrame:
    eligible = reviews.where(F.col("review_text_clean").isNotNull() & (F.col("review_text_clean") != ""))
    return seeded_sample(eligible, k, seeded_hash(seed, "review_id"), [F.col("review_id")]) \
        .select("review_id", "review_text", "liked")


def recent_orders(silver: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    order = [F.col("order_ts").desc(), F.col("order_id").desc_nulls_last()]
    return _ranked_top(silver.where(F.col("order_ts").isNotNull()), order, k).select(
        "rank", "order_id", "order_ts", "restaurant_id", "distance_km", "delivery_time_min", "weather")


def outlier_rate(fact: DataFrame) -> DataFrame:
    """Share of flagged fact rows overall (scope 'all') and per day, in one rollup pass."""
    rolled = fact.rollup("date_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(either_flag()).alias("flagged_rows"),
        F.grouping_id().alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("day")).alias("scope"),
        "date_key", "rows", "flagged_rows",
        (F.col("flagged_rows") / F.col("rows")).alias("outlier_rate"))


def order_concentration(fact: DataFrame, stage, by: str = "restaurant_id") -> DataFrame:
    """Each group's share of fact rows and the cumulative share in rank order.

    ``by`` is the grouping column: restaurant_id (default) or cuisine. Groups
    are ranked by orders descending, then the group value ascending, NULL last.
    """
    counts = fact.groupBy(by).agg(F.count(F.lit(1)).alias("orders"))
    order = [F.col("orders").desc(), F.col(by).asc_nulls_last()]
    ranked = global_row_number(counts, order, stage, name="rank",
                               running_sum="orders", running_name="_cum")
    total = ranked.agg(F.sum("orders")).first()[0] or 0
    return ranked.select(F.col("rank").cast("int").alias("rank"), by, "orders",
                         (F.col("orders") / F.lit(total)).alias("share"),
                         (F.col("_cum") / F.lit(total)).alias("cumulative_share"))


def weather_traffic_cube(silver: DataFrame) -> DataFrame:
    """Mean delivery time for every (weather, traffic) pair, each one alone and overall."""
    return silver.cube("weather", "traffic_level").agg(
        F.count(F.lit(1)).alias("orders"), _avg_delivery(),
        F.count_if(F.coalesce(F.col("is_delivery_time_outlier"), F.lit(False))).alias("outlier_orders"))


def city_daily_orders(silver: DataFrame, restaurants: DataFrame) -> DataFrame:
    with_city = silver.join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
    return with_city.groupBy("city", "order_date").agg(F.count(F.lit(1)).alias("orders"), _avg_delivery())


def liked_rate_by_cuisine(fact: DataFrame) -> DataFrame:
    labelled = fact.where(F.col("liked").isNotNull())
    return labelled.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("labelled_reviews"),
        F.count_if(F.col("liked") == 1).alias("liked_reviews")).select(
        "cuisine", "labelled_reviews", "liked_reviews",
        round_half_up(F.col("liked_reviews") * 100.0 / F.col("labelled_reviews"), 1).alias("pct_liked"))


def delivery_time_by_courier_experience(silver: DataFrame) -> DataFrame:
    return silver.groupBy("courier_experience_yrs").agg(
        F.count(F.lit(1)).alias("orders"), _avg_delivery(),
        round_half_up(F.avg("distance_km"), 1).alias("avg_distance_km"))


def delivery_time_by_time_of_day(silver: DataFrame) -> DataFrame:
    """Count, mean and exact median per band; the median keeps one count per distinct value."""
    return silver.groupBy("time_of_day").agg(
        F.count(F.lit(1)).alias("orders"), _avg_delivery(),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delivery_time_min)")
        .cast("int").alias("median_delivery_time_min"))


def orders_by_weekday(fact: DataFrame) -> DataFrame:
    """Observed days, orders and mean delivery time per weekday, from one row per day."""
    days = (fact.where(F.col("date_key").isNotNull()).groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("_orders"), F.sum("delivery_time_min").alias("_minutes"),
                 F.count("delivery_time_min").alias("_timed")).withColumn("_date", date_of_key("date_key")))
    return (days.groupBy(day_name("_date").alias("day_name"), is_weekend("_date").alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("_orders").alias("orders"),
                 round_half_up(F.try_divide(F.sum("_minutes"), F.sum("_timed")), 1).alias("avg_delivery_time_min"))
            .select("day_name", "is_weekend", "days", "orders",
                    (F.col("orders") / F.col("days")).alias("orders_per_day"), "avg_delivery_time_min"))


def restaurant_scorecard(dim: DataFrame, silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listed restaurant: volume, delivery time, outliers, review sentiment and rating.

    Each order's labelled reviews are first reduced to (sum, count) per order,
    joined to silver orders once, and everything per restaurant comes out of
    one grouped aggregate.
    """
    per_order = (reviews.where(F.col("liked").isNotNull() & F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.sum("liked").alias("_liked"), F.count(F.lit(1)).alias("_labels")))
    stats = (silver.where(F.col("restaurant_id").isNotNull())
             .join(per_order, "order_id", "left")
             .groupBy("restaurant_id").agg(
                 F.count(F.lit(1)).alias("orders"), _avg_delivery(),
                 F.count_if(either_flag()).alias("outlier_orders"),
                 F.count(F.col("_labels")).alias("reviewed_orders"),
                 round_half_up(F.sum("_liked") * 100.0 / F.sum("_labels"), 1).alias("pct_liked")))
    return (dim.select("restaurant_id", "name", "city", "cuisine", "aggregate_rating", "votes")
            .join(stats, "restaurant_id", "left")
            .select("restaurant_id", "name", "city", "cuisine", "aggregate_rating", "votes",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    "avg_delivery_time_min",
                    F.coalesce("outlier_orders", F.lit(0)).cast("long").alias("outlier_orders"),
                    F.coalesce("reviewed_orders", F.lit(0)).cast("long").alias("reviewed_orders"),
                    "pct_liked"))


def hourly_order_profile(fact_rows: DataFrame) -> DataFrame:
    """Orders, mean delivery time and outlier share per hour of the order time (NULL: no time)."""
    return fact_rows.groupBy(F.hour("order_ts").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("orders"), _avg_delivery(),
        (F.count_if(either_flag()) / F.count(F.lit(1))).alias("outlier_share"))


def restaurant_daily_trend(silver: DataFrame, window_days: int = 7) -> DataFrame:
    """Orders and mean delivery time per restaurant and day, with a trailing moving average.

    ``orders_7d_avg`` is the restaurant's orders over the ``window_days`` calendar days
    ending that day divided by ``window_days`` (days without orders count as zero).
    Orders are first reduced to one row per restaurant and day, so the window runs
    over at most one row per day per restaurant, however busy the restaurant is.
    """
    daily = (silver.where(F.col("order_date").isNotNull())
             .groupBy("restaurant_id", "order_date")
             .agg(F.count(F.lit(1)).alias("orders"), _avg_delivery()))
    trailing = (Window.partitionBy("restaurant_id").orderBy(F.unix_date("order_date"))
                .rangeBetween(-(window_days - 1), 0))
    return daily.select("restaurant_id", "order_date", "orders", "avg_delivery_time_min",
                        (F.sum("orders").over(trailing) / F.lit(float(window_days))).alias("orders_7d_avg"))


def approx_delivery_time_percentiles(silver: DataFrame, restaurants: DataFrame,
                                     rank_error: float = 0.01) -> DataFrame:
    """Median, p90 and p99 delivery time per city from a mergeable sketch per group."""
    accuracy = int(2.0 / rank_error)
    with_city = silver.join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
    p = F.percentile_approx("delivery_time_min", [0.5, 0.9, 0.99], accuracy)
    agg = with_city.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), p.alias("_p"))
    return agg.select("city", "orders",
                      F.col("_p")[0].cast("int").alias("p50_delivery_time_min"),
                      F.col("_p")[1].cast("int").alias("p90_delivery_time_min"),
                      F.col("_p")[2].cast("int").alias("p99_delivery_time_min"))


def approx_distinct_restaurants_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct restaurants per order day from a HyperLogLog++ sketch per group."""
    return (silver.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("restaurant_id", rsd).cast("long").alias("restaurants_estimate")))


def orphan_orders(silver: DataFrame, listings: DataFrame) -> DataFrame:
    """Restaurant references of orders that no listing explains (NULL is one row)."""
    # One row per restaurant before the join, however many orders it has.
    ordered = silver.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return ordered.join(listings.select("restaurant_id"), "restaurant_id", "left_anti")


def outlier_count(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("is_distance_outlier")).alias("distance_outliers"),
        F.count_if(F.col("is_delivery_time_outlier")).alias("delivery_time_outliers"),
        F.count_if(either_flag()).alias("outlier_orders")).select(
        "total_orders", "distance_outliers", "delivery_time_outliers", "outlier_orders",
        F.when(F.col("total_orders") > 0, F.col("outlier_orders") / F.col("total_orders"))
        .alias("outlier_share"))


def review_link_quality(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Missing and dangling review references and orders with several reviews."""
    per_order = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    orders = silver.select("order_id", F.lit(True).alias("_known"))
    n, known, keyed = F.col("_n"), F.col("_known").isNotNull(), F.col("order_id").isNotNull()
    reviewed = known & n.isNotNull()
    # NULL keys never meet, so each side's NULL row stays on its own.
    return per_order.join(orders, "order_id", "full").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("reviews"),
        F.coalesce(F.sum(F.when(~keyed, n)), F.lit(0)).alias("null_order"),
        F.coalesce(F.sum(F.when(keyed & ~known, n)), F.lit(0)).alias("dangling"),
        F.count_if(reviewed).alias("reviewed_orders"),
        F.count_if(reviewed & (n >= 2)).alias("multi_reviewed_orders"),
        F.try_divide(F.count_if(reviewed), F.count_if(known)).alias("reviewed_share"))


# ---- jobs over a landed data set --------------------------------------------------

def run_kpi_counters(spark, tables_dir):
    return kpi_counters(DeliveryLayers(spark, tables_dir).fact_orders)


def run_orders_per_day(spark, tables_dir):
    return orders_per_day(DeliveryLayers(spark, tables_dir).daily_summary)


def run_orders_by_cuisine(spark, tables_dir):
    return count_by(DeliveryLayers(spark, tables_dir).fact_orders, "cuisine")


def run_delivery_time_by_weather(spark, tables_dir):
    return delivery_time_by(DeliveryLayers(spark, tables_dir).fact_orders, "weather")


def run_delivery_time_by_traffic(spark, tables_dir):
    return delivery_time_by(DeliveryLayers(spark, tables_dir).fact_orders, "traffic_level")


def run_delivery_time_by_vehicle(spark, tables_dir):
    return delivery_time_by(DeliveryLayers(spark, tables_dir).fact_orders, "vehicle_type")


def run_top_rated_restaurants(spark, tables_dir):
    return top_rated_restaurants(DeliveryLayers(spark, tables_dir).dim_restaurant)


def run_most_ordered_restaurants(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return most_ordered_restaurants(lay.fact_orders, lay.dim_restaurant)


def run_outlier_orders(spark, tables_dir):
    return outlier_orders(DeliveryLayers(spark, tables_dir).fact_orders)


def run_sample_reviews(spark, tables_dir):
    return sample_reviews(DeliveryLayers(spark, tables_dir).silver_reviews)


def run_recent_orders(spark, tables_dir):
    return recent_orders(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_outlier_rate(spark, tables_dir):
    return outlier_rate(DeliveryLayers(spark, tables_dir).fact_orders)


def run_order_concentration(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return order_concentration(lay.fact_orders, lay.warehouse.stage)


def run_delivery_time_by_weather_and_traffic(spark, tables_dir):
    return weather_traffic_cube(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_city_daily_orders(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return city_daily_orders(lay.silver_orders_core, lay.silver_restaurants)


def run_liked_rate_by_cuisine(spark, tables_dir):
    return liked_rate_by_cuisine(DeliveryLayers(spark, tables_dir).fact_orders)


def run_delivery_time_by_courier_experience(spark, tables_dir):
    return delivery_time_by_courier_experience(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_delivery_time_by_time_of_day(spark, tables_dir):
    return delivery_time_by_time_of_day(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_orders_by_weekday(spark, tables_dir):
    return orders_by_weekday(DeliveryLayers(spark, tables_dir).fact_orders)


def run_restaurant_scorecard(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return restaurant_scorecard(lay.dim_restaurant, lay.silver_orders_core, lay.silver_reviews)


def run_approx_delivery_time_percentiles(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return approx_delivery_time_percentiles(lay.silver_orders_core, lay.silver_restaurants)


def run_approx_distinct_restaurants_per_day(spark, tables_dir):
    return approx_distinct_restaurants_per_day(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_orphan_orders(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return orphan_orders(lay.silver_orders_core, lay.table("restaurant_listings"))


def run_outlier_count(spark, tables_dir):
    return outlier_count(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_hourly_order_profile(spark, tables_dir):
    return hourly_order_profile(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_restaurant_daily_trend(spark, tables_dir):
    return restaurant_daily_trend(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_review_link_quality(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return review_link_quality(lay.silver_reviews, lay.silver_orders_core)


# ---- the same reports as SQL over the landed tables, used by tests --------------



_FLAG = "(coalesce(is_distance_outlier, false) OR coalesce(is_delivery_time_outlier, false))"

KPI_COUNTERS_SQL = layers_sql("""
SELECT count(*) AS total_orders, round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
       round(avg(distance_km), 1) AS avg_distance_km, round(avg(liked) * 100, 1) AS pct_liked
FROM fact_orders""")

ORDERS_PER_DAY_SQL = layers_sql("""
SELECT d.order_date, d.date_key, d.day_name, d.is_weekend, s.total_orders
FROM daily_summary s JOIN dim_date d ON d.date_key = s.date_key ORDER BY d.order_date""")

ORDERS_BY_CUISINE_SQL = layers_sql("SELECT cuisine, count(*) AS orders FROM fact_orders GROUP BY cuisine")


def _delivery_time_by_sql(column: str, source: str = "fact_orders") -> str:
    return layers_sql(f"""
SELECT {column}, count(*) AS orders, round(avg(delivery_time_min), 1) AS avg_delivery_time_min
FROM {source} GROUP BY {column}""")


DELIVERY_TIME_BY_WEATHER_SQL = _delivery_time_by_sql("weather")
DELIVERY_TIME_BY_TRAFFIC_SQL = _delivery_time_by_sql("traffic_level")
DELIVERY_TIME_BY_VEHICLE_SQL = _delivery_time_by_sql("vehicle_type")

TOP_RATED_RESTAURANTS_SQL = layers_sql("""
SELECT CAST(row_number() OVER (ORDER BY aggregate_rating DESC NULLS LAST, votes DESC NULLS LAST, restaurant_id) AS INTEGER) AS rank,
       restaurant_id, name, city, cuisine, aggregate_rating, votes
FROM dim_restaurant
ORDER BY aggregate_rating DESC NULLS LAST, votes DESC NULLS LAST, restaurant_id LIMIT 10""")

MOST_ORDERED_RESTAURANTS_SQL = layers_sql("""
SELECT CAST(row_number() OVER (ORDER BY c.orders DESC, c.restaurant_id) AS INTEGER) AS rank,
       c.restaurant_id, d.name, d.city, d.cuisine, c.orders
FROM (SELECT restaurant_id, count(*) AS orders FROM fact_orders
      WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id) c
JOIN dim_restaurant d ON d.restaurant_id = c.restaurant_id
ORDER BY c.orders DESC, c.restaurant_id LIMIT 10""")

OUTLIER_ORDERS_SQL = layers_sql(f"""
SELECT order_id, restaurant_id, date_key, city, distance_km, delivery_time_min,
       is_distance_outlier, is_delivery_time_outlier
FROM fact_orders WHERE {_FLAG}""")

RECENT_ORDERS_SQL = layers_sql("""
SELECT CAST(row_number() OVER (ORDER BY order_ts DESC, order_id DESC NULLS LAST) AS INTEGER) AS rank,
       order_id, order_ts, restaurant_id, distance_km, delivery_time_min, weather
FROM silver_core WHERE order_ts IS NOT NULL
ORDER BY order_ts DESC, order_id DESC NULLS LAST LIMIT 10""")

OUTLIER_RATE_SQL = layers_sql(f"""
SELECT 'all' AS scope, CAST(NULL AS INTEGER) AS date_key, count(*) AS rows,
       count(*) FILTER (WHERE {_FLAG}) AS flagged_rows,
       count(*) FILTER (WHERE {_FLAG}) / count(*) AS outlier_rate
FROM fact_orders
UNION ALL
SELECT 'day', date_key, count(*), count(*) FILTER (WHERE {_FLAG}),
       count(*) FILTER (WHERE {_FLAG}) / count(*)
FROM fact_orders GROUP BY date_key""")

ORDER_CONCENTRATION_SQL = layers_sql("""
SELECT CAST(rank AS INTEGER) AS rank, restaurant_id, orders, orders / total AS share,
       sum(orders) OVER (ORDER BY rank) / total AS cumulative_share
FROM (SELECT restaurant_id, orders, sum(orders) OVER () AS total,
             row_number() OVER (ORDER BY orders DESC, restaurant_id ASC NULLS LAST) AS rank
      FROM (SELECT restaurant_id, count(*) AS orders FROM fact_orders GROUP BY restaurant_id))""")

DELIVERY_TIME_BY_WEATHER_AND_TRAFFIC_SQL = layers_sql("""
SELECT weather, traffic_level, count(*) AS orders,
       round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
       count(*) FILTER (WHERE is_delivery_time_outlier) AS outlier_orders
FROM silver_core GROUP BY CUBE (weather, traffic_level)""")

CITY_DAILY_ORDERS_SQL = layers_sql("""
SELECT r.city, o.order_date, count(*) AS orders, round(avg(o.delivery_time_min), 1) AS avg_delivery_time_min
FROM silver_core o LEFT JOIN silver_restaurants r ON r.restaurant_id = o.restaurant_id
GROUP BY r.city, o.order_date""")

LIKED_RATE_BY_CUISINE_SQL = layers_sql("""
SELECT cuisine, count(*) AS labelled_reviews, count(*) FILTER (WHERE liked = 1) AS liked_reviews,
       round(count(*) FILTER (WHERE liked = 1) * 100.0 / count(*), 1) AS pct_liked
FROM fact_orders WHERE liked IS NOT NULL GROUP BY cuisine""")

DELIVERY_TIME_BY_COURIER_EXPERIENCE_SQL = layers_sql("""
SELECT courier_experience_yrs, count(*) AS orders, round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
       round(avg(distance_km), 1) AS avg_distance_km
FROM silver_core GROUP BY courier_experience_yrs""")

DELIVERY_TIME_BY_TIME_OF_DAY_SQL = layers_sql("""
SELECT time_of_day, count(*) AS orders, round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
       CAST(max(CASE WHEN rn = ceil(0.5 * n) THEN delivery_time_min END) AS INTEGER) AS median_delivery_time_min
FROM (SELECT time_of_day, delivery_time_min,
             CASE WHEN delivery_time_min IS NOT NULL THEN row_number() OVER (
                  PARTITION BY time_of_day, delivery_time_min IS NULL ORDER BY delivery_time_min) END AS rn,
             count(delivery_time_min) OVER (PARTITION BY time_of_day) AS n
      FROM silver_core)
GROUP BY time_of_day""")

ORDERS_BY_WEEKDAY_SQL = layers_sql("""
SELECT d.day_name, d.is_weekend, count(DISTINCT f.date_key) AS days, count(*) AS orders,
       count(*) / count(DISTINCT f.date_key) AS orders_per_day,
       round(avg(f.delivery_time_min), 1) AS avg_delivery_time_min
FROM fact_orders f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.day_name, d.is_weekend""")

RESTAURANT_SCORECARD_SQL = layers_sql(f"""
SELECT d.restaurant_id, d.name, d.city, d.cuisine, d.aggregate_rating, d.votes,
       coalesce(o.orders, 0) AS orders, o.avg_delivery_time_min,
       coalesce(o.outlier_orders, 0) AS outlier_orders,
       coalesce(v.reviewed_orders, 0) AS reviewed_orders, v.pct_liked
FROM dim_restaurant d
LEFT JOIN (SELECT restaurant_id, count(*) AS orders,
                  round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
                  count(*) FILTER (WHERE {_FLAG}) AS outlier_orders
           FROM silver_core GROUP BY restaurant_id) o ON o.restaurant_id = d.restaurant_id
LEFT JOIN (SELECT s.restaurant_id, count(DISTINCT s.order_id) AS reviewed_orders,
                  round(avg(r.liked) * 100, 1) AS pct_liked
           FROM silver_core s JOIN silver_reviews r ON r.order_id = s.order_id
           WHERE r.liked IS NOT NULL GROUP BY s.restaurant_id) v ON v.restaurant_id = d.restaurant_id""")

APPROX_DISTINCT_RESTAURANTS_PER_DAY_SQL = layers_sql("""
SELECT order_date, count(*) AS orders, count(DISTINCT restaurant_id) AS restaurants_estimate
FROM silver_core WHERE order_date IS NOT NULL GROUP BY order_date""")

ORPHAN_ORDERS_SQL = layers_sql("""
SELECT o.restaurant_id, count(*) AS orders, min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date
FROM silver_core o
WHERE o.restaurant_id IS NULL
   OR o.restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_listings)
GROUP BY o.restaurant_id""")

OUTLIER_COUNT_SQL = layers_sql(f"""
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE is_distance_outlier) AS distance_outliers,
       count(*) FILTER (WHERE is_delivery_time_outlier) AS delivery_time_outliers,
       count(*) FILTER (WHERE {_FLAG}) AS outlier_orders,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_FLAG}) / count(*) END AS outlier_share
FROM silver_core""")

REVIEW_LINK_QUALITY_SQL = layers_sql("""
SELECT (SELECT count(*) FROM silver_reviews) AS reviews,
       (SELECT count(*) FROM silver_reviews WHERE order_id IS NULL) AS null_order,
       (SELECT count(*) FROM silver_reviews r WHERE r.order_id IS NOT NULL
          AND r.order_id NOT IN (SELECT order_id FROM silver_core WHERE order_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT s.order_id) FROM silver_core s JOIN silver_reviews r ON r.order_id = s.order_id) AS reviewed_orders,
       (SELECT count(*) FROM (SELECT s.order_id FROM silver_core s JOIN silver_reviews r ON r.order_id = s.order_id
          GROUP BY s.order_id HAVING count(*) >= 2)) AS multi_reviewed_orders,
       (SELECT count(DISTINCT s.order_id) FROM silver_core s JOIN silver_reviews r ON r.order_id = s.order_id)
         / (SELECT count(*) FROM silver_core) AS reviewed_share""")

HOURLY_ORDER_PROFILE_SQL = layers_sql(f"""
SELECT CAST(hour(order_ts) AS INTEGER) AS order_hour, count(*) AS orders,
       round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
       count(*) FILTER (WHERE {_FLAG}) / count(*) AS outlier_share
FROM silver_core GROUP BY 1""")

RESTAURANT_DAILY_TREND_SQL = layers_sql("""
SELECT restaurant_id, order_date, orders, avg_delivery_time_min,
       sum(orders) OVER (PARTITION BY restaurant_id ORDER BY order_date
                         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS orders_7d_avg
FROM (SELECT restaurant_id, order_date, count(*) AS orders, round(avg(delivery_time_min), 1) AS avg_delivery_time_min
      FROM silver_core WHERE order_date IS NOT NULL GROUP BY restaurant_id, order_date)""")
