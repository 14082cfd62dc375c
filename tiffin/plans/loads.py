"""Layer jobs: build a layer over the landed data set, overwrite its table, return it.

Each job writes its table into a warehouse folder under the session's shared
checkpoint root and returns the table as read back from storage, so what a
caller sees is exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.plans.gold import daily_summary
from tiffin.plans.incremental import with_batch_ids
from tiffin.plans.layers import (ALL_CSV_ROWS, RECORDED_ROWS, UNRECORDED_ROWS, DeliveryLayers,
                                  layers_sql)
from tiffin.plans.pipelines import (LAYER_TABLES, LEDGER, DeliveryLoads, TableOrderSource,
                                    replay_jobs)
from tiffin.schemas import ORDER_COLUMNS, SILVER_ORDER_COLUMNS
from tiffin.sources import tables as TB
from tiffin.sources.landing import csv_files
from tiffin.sources.warehouse import Warehouse


def _written(lay: DeliveryLayers, name: str, df: DataFrame) -> DataFrame:
    return lay.warehouse.overwrite(name, df)


def run_silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = DeliveryLayers(spark, tables_dir)
    return _written(lay, "silver_orders", lay.silver_orders)


def run_silver_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = DeliveryLayers(spark, tables_dir)
    return _written(lay, "silver_restaurants", lay.silver_restaurants)


def run_silver_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = DeliveryLayers(spark, tables_dir)
    return _written(lay, "silver_reviews", lay.silver_reviews)


def run_dim_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = DeliveryLayers(spark, tables_dir)
    return _written(lay, "gold_dim_restaurant", lay.dim_restaurant)


def run_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = DeliveryLayers(spark, tables_dir)
    return _written(lay, "gold_dim_date", lay.dim_date)


def run_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    lay = DeliveryLayers(spark, tables_dir)
    return _written(lay, "gold_fact_orders", lay.fact_orders)


def run_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold daily summary, aggregated from the stored fact and sorted by day."""
    lay = DeliveryLayers(spark, tables_dir)
    fact = _written(lay, "gold_fact_orders", lay.fact_orders)
    return _written(lay, "gold_daily_summary", daily_summary(fact)).orderBy("date_key")


SILVER_ORDERS_SQL = layers_sql("SELECT " + ", ".join(SILVER_ORDER_COLUMNS) + " FROM silver_orders")
SILVER_RESTAURANTS_SQL = layers_sql("SELECT * FROM silver_restaurants")
SILVER_REVIEWS_SQL = layers_sql("SELECT * FROM silver_reviews")
DIM_RESTAURANT_SQL = layers_sql("SELECT * FROM dim_restaurant")
DIM_DATE_SQL = layers_sql("SELECT * FROM dim_date")
FACT_ORDERS_SQL = layers_sql("SELECT * FROM fact_orders")
DAILY_SUMMARY_SQL = layers_sql("SELECT * FROM daily_summary ORDER BY date_key")


# ---- load jobs over a landed data set ------------------------------------------------

def table_loads(spark: SparkSession, tables_dir: str, label: str = "loads"):
    """Load jobs over landed tables, writing into a fresh warehouse folder."""

    def read(name):
        return lambda: TB.read_table(spark, tables_dir, name)

    return DeliveryLoads(spark, Warehouse.fresh(spark, label),
                         TableOrderSource(TB.landed_order_rows(spark, tables_dir)),
                         listing=read(TB.LANDING), reviews=read(TB.REVIEWS),
                         restaurants=read(TB.RESTAURANTS))


def ledger_csv_files(spark, tables_dir):
    ledger = TB.read_table(spark, tables_dir, TB.LEDGER)
    return ledger.where(F.col("file_path").endswith(".csv")).select("file_path").distinct()


def seed_ledger(jobs, spark, tables_dir):
    """Start the warehouse ledger from the ledger as the last scheduled load left it."""
    jobs.wh.overwrite(LEDGER, with_batch_ids(TB.read_table(spark, tables_dir, TB.LEDGER)))


def run_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all tables from every listed '.csv' file and both exports; returns the daily summary."""
    return table_loads(spark, tables_dir, "full-load").full_load()


def run_layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the ten tables of a full load, observed while writing."""
    jobs = table_loads(spark, tables_dir, "row-counts")
    jobs.full_load()
    rows = [(name, int(jobs.row_counts[name])) for name in LAYER_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def run_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables as a full load of the recorded files left them, then one scheduled run."""
    jobs = table_loads(spark, tables_dir, "incremental-load")
    jobs.full_load(files=ledger_csv_files(spark, tables_dir))
    return jobs.incremental_run()


def run_incremental_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended to bronze for the files the ledger lacks; the ledger gets those paths after."""
    jobs = table_loads(spark, tables_dir, "incremental-bronze")
    seed_ledger(jobs, spark, tables_dir)
    appended, new_files, batch_id = jobs.incremental_bronze()
    if batch_id is not None:
        jobs.record_files(new_files, batch_id)
    return appended.select(*ORDER_COLUMNS, "_source_file", "_ingested_at")


def run_record_processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after one run's bronze append recorded its new files with a new batch id."""
    jobs = table_loads(spark, tables_dir, "record-files")
    seed_ledger(jobs, spark, tables_dir)
    _, new_files, batch_id = jobs.incremental_bronze()
    if batch_id is None:
        return jobs.ledger()
    return jobs.record_files(new_files, batch_id)


def run_rolling_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All '.csv' files loaded into bronze, then the profile of each day, week and four weeks from the kept summaries."""
    jobs = table_loads(spark, tables_dir, "load-profile")
    _, new_files, batch_id = jobs.incremental_bronze()
    if batch_id is not None:
        jobs.record_files(new_files, batch_id)
    return jobs.load_profile()


INCREMENTAL_SILVER_COLUMNS = ["order_id", "restaurant_id", "order_ts", "order_date", "_source_file",
                              "distance_km", "delivery_time_min", "is_distance_outlier",
                              "is_delivery_time_outlier", "distance_km_norm", "delivery_time_min_norm",
                              "prep_time_min_norm", "courier_experience_yrs_norm"]


def run_incremental_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the recorded files, then the new files' batch cleaned and upserted."""
    jobs = table_loads(spark, tables_dir, "incremental-silver")
    jobs.full_load(files=ledger_csv_files(spark, tables_dir))
    batch, _, batch_id = jobs.incremental_bronze()
    silver = jobs.incremental_silver(batch.drop("_batch_id"))
    return silver.select(*INCREMENTAL_SILVER_COLUMNS)


def run_refresh_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt from current silver; returns the refreshed date dimension."""
    jobs = table_loads(spark, tables_dir, "refresh-gold")
    jobs.full_load()
    return jobs.refresh_gold()


REPROCESS_COLUMNS = ["order_id", "restaurant_id", "order_ts", "order_date", "weather", "traffic_level",
                     "distance_km", "delivery_time_min", "is_distance_outlier", "is_delivery_time_outlier",
                     "distance_km_norm", "delivery_time_min_norm", "prep_time_min_norm",
                     "courier_experience_yrs_norm"]


def run_reprocess_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of bronze cleaned again with the fences the full load saved, upserted into silver."""
    jobs = table_loads(spark, tables_dir, "reprocess")
    jobs.full_load()
    return jobs.reprocess_silver(jobs.saved_fences()).select(*REPROCESS_COLUMNS)


def run_withdraw_landing_files(spark: SparkSession, tables_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Silver orders after a full load from which the given files, by default all corrections, were taken back."""
    jobs = table_loads(spark, tables_dir, "withdraw-files")
    jobs.full_load()
    if paths is None:
        name = F.element_at(F.split("file_path", "/"), -1)
        files = csv_files(TB.read_table(spark, tables_dir, TB.LANDING)).where(name.startswith("corrections_"))
    else:
        files = spark.createDataFrame([(p,) for p in paths], "file_path string")
    return jobs.withdraw_files(files)


def run_replay_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final silver after one scheduled run per '.csv' file in arrival order from an empty state."""
    return replay_jobs(table_loads(spark, tables_dir, "replay"))


REPLAY_COLUMNS = ["order_id", "_source_file", "order_date", "is_distance_outlier",
                  "is_delivery_time_outlier", "distance_km_norm", "delivery_time_min_norm",
                  "prep_time_min_norm", "courier_experience_yrs_norm"]



# ---- reference SQL for the load jobs --------------------------------------------------

FULL_LOAD_SQL = DAILY_SUMMARY_SQL
REFRESH_GOLD_SQL = DIM_DATE_SQL
REPROCESS_SILVER_SQL = layers_sql("SELECT " + ", ".join(REPROCESS_COLUMNS) + " FROM silver_orders")

WITHDRAW_LANDING_FILES_SQL = layers_sql(
    "SELECT " + ", ".join(SILVER_ORDER_COLUMNS) + " FROM silver_orders",
    ALL_CSV_ROWS + " AND NOT regexp_matches(landing_file, '(^|/)corrections_[^/]*$')")

LAYER_ROW_COUNTS_SQL = layers_sql("""
SELECT 'bronze_orders' AS table_name, (SELECT count(*) FROM bronze) AS rows
UNION ALL SELECT 'bronze_reviews', (SELECT count(*) FROM order_reviews)
UNION ALL SELECT 'bronze_restaurants', (SELECT count(*) FROM restaurant_listings)
UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'silver_reviews', (SELECT count(*) FROM silver_reviews)
UNION ALL SELECT 'silver_restaurants', (SELECT count(*) FROM silver_restaurants)
UNION ALL SELECT 'gold_dim_restaurant', (SELECT count(*) FROM dim_restaurant)
UNION ALL SELECT 'gold_dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'gold_fact_orders', (SELECT count(*) FROM fact_orders)
UNION ALL SELECT 'gold_daily_summary', (SELECT count(*) FROM daily_summary)""")

_UPSERTED_SILVER = (
    "old_silver AS (" + layers_sql("SELECT * FROM silver_orders", RECORDED_ROWS) + "),\n"
    "batch_silver AS (" + layers_sql("SELECT * FROM silver_orders", UNRECORDED_ROWS, ALL_CSV_ROWS) + "),\n"
    "upserted AS (SELECT * FROM old_silver o WHERE NOT EXISTS (\n"
    "  SELECT 1 FROM batch_silver b WHERE b.order_id IS NOT DISTINCT FROM o.order_id)\n"
    "  UNION ALL SELECT * FROM batch_silver)")

INCREMENTAL_SILVER_SQL = ("WITH " + _UPSERTED_SILVER + "\nSELECT " + ", ".join(INCREMENTAL_SILVER_COLUMNS)
                          + " FROM upserted")

INCREMENTAL_LOAD_SQL = ("WITH " + _UPSERTED_SILVER + ",\n"
                        "restaurants AS (" + layers_sql("SELECT * FROM silver_restaurants") + "),\n"
                        "reviews AS (" + layers_sql("SELECT * FROM silver_reviews") + ")\n" + """
SELECT date_key, count(*) AS total_orders, round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
       round(avg(distance_km), 1) AS avg_distance_km, round(avg(liked) * 100, 1) AS pct_liked
FROM (SELECT CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER)
               AS date_key, o.delivery_time_min, o.distance_km, v.liked
      FROM upserted o
      LEFT JOIN restaurants r ON r.restaurant_id = o.restaurant_id
      LEFT JOIN reviews v ON v.order_id = o.order_id)
GROUP BY date_key ORDER BY date_key""")
