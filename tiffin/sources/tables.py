"""Read the landed data set when it is held as Parquet tables in one folder.

The tables carry exactly what the load jobs receive: order rows tagged with the
landing file they came in (``delivery_orders``), the listing of the landing
folder (``landing_files``), the processed-files ledger (``file_ledger``), the
restaurant export (``restaurant_listings``), the review export
(``order_reviews``) and the raw lines of the source CSV files
(``source_lines``). Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.columns import is_csv_path

ORDERS = "delivery_orders"
REVIEWS = "order_reviews"
RESTAURANTS = "restaurant_listings"
LANDING = "landing_files"
LEDGER = "file_ledger"
SOURCE_LINES = "source_lines"


def table_path(tables_dir: str, name: str) -> str:
    if "://" in tables_dir:
        return f"{tables_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landed_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows of '.csv' landing files; other files in the folder are not data."""
    orders = read_table(spark, tables_dir, ORDERS)
    return orders.where(is_csv_path("landing_file"))
