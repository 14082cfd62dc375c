"""Declared schemas of the landed sources and the ledger.

Every read uses one of these instead of type inference, so a batch can never
drift to other types, and a CSV whose header differs from the declared columns
fails the load instead of silently swapping values.
"""

from pyspark.sql import types as T

#: Order rows as they sit in the daily landing CSV files, in file column order.
ORDER_FILE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("weather", T.StringType()),
    T.StructField("traffic_level", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("prep_time_min", T.IntegerType()),
    T.StructField("courier_experience_yrs", T.DoubleType()),
    T.StructField("delivery_time_min", T.IntegerType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("order_ts", T.StringType()),
])

ORDER_COLUMNS = [f.name for f in ORDER_FILE_SCHEMA.fields]

#: The four measures that are profiled and min-max normalized.
MEASURES = ["distance_km", "delivery_time_min", "prep_time_min", "courier_experience_yrs"]

#: The two measures that get outlier flags.
FLAGGED_MEASURES = {"distance_km": "is_distance_outlier",
                    "delivery_time_min": "is_delivery_time_outlier"}

#: Review export rows (CSV with quoted free text).
REVIEW_FILE_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("liked", T.StringType()),
])

#: Restaurant export elements (one JSON array).
RESTAURANT_FILE_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("cuisines", T.StringType()),
    T.StructField("cost_for_two", T.LongType()),
    T.StructField("has_online_delivery", T.StringType()),
    T.StructField("price_range", T.LongType()),
    T.StructField("aggregate_rating", T.DoubleType()),
    T.StructField("votes", T.LongType()),
])

#: The processed-files ledger; batch_id numbers the runs (earlier rows are batch 0).
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

SILVER_ORDER_COLUMNS = ORDER_COLUMNS + [
    "_source_file", "order_date", "is_distance_outlier", "is_delivery_time_outlier",
] + [f"{m}_norm" for m in MEASURES]

FACT_COLUMNS = [
    "order_id", "restaurant_id", "date_key", "distance_km", "delivery_time_min",
    "prep_time_min", "courier_experience_yrs", "weather", "traffic_level", "vehicle_type",
    "time_of_day", "city", "cuisine", "liked", "is_distance_outlier", "is_delivery_time_outlier",
]

DIM_RESTAURANT_COLUMNS = [
    "restaurant_id", "name", "city", "cuisine", "cost_for_two", "aggregate_rating",
    "votes", "has_online_delivery", "price_range",
]

DAILY_SUMMARY_COLUMNS = ["date_key", "total_orders", "avg_delivery_time_min",
                         "avg_distance_km", "pct_liked"]
