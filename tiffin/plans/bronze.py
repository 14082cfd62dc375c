"""Bronze layer: landed rows as they arrived, with lineage (load time and source file).

No cleaning, casting or dedup happens here; exact repeats and NULL keys stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.schemas import ORDER_COLUMNS, RESTAURANT_FILE_SCHEMA, REVIEW_FILE_SCHEMA

BRONZE_ORDER_COLUMNS = ORDER_COLUMNS + ["_ingested_at", "_source_file"]

#: Paths of the review and restaurant exports, relative to the storage root.
REVIEW_EXPORT_PATH = "landing/reviews/reviews.csv"
RESTAURANT_EXPORT_PATH = "nosql/restaurants.json"


def _load_time(ingested_at: Column | None) -> Column:
    return ingested_at if ingested_at is not None else F.current_timestamp()


def bronze_orders(rows: DataFrame, file_col: str = "landing_file",
                  ingested_at: Column | None = None) -> DataFrame:
    """Order rows with ``_ingested_at`` (one value per load) and ``_source_file``."""
    return rows.select(*ORDER_COLUMNS,
                       _load_time(ingested_at).alias("_ingested_at"),
                       F.col(file_col).alias("_source_file"))


def bronze_reviews(rows: DataFrame, source_file: str = REVIEW_EXPORT_PATH,
                   ingested_at: Column | None = None) -> DataFrame:
    """Review rows as given, with lineage."""
    return rows.select(*[f.name for f in REVIEW_FILE_SCHEMA.fields],
                       _load_time(ingested_at).alias("_ingested_at"),
                       F.lit(source_file).alias("_source_file"))


def bronze_restaurants(rows: DataFrame, source_file: str = RESTAURANT_EXPORT_PATH,
                       ingested_at: Column | None = None) -> DataFrame:
    """Restaurant listing rows as given (cuisines still the full list), with lineage."""
    return rows.select(*[f.name for f in RESTAURANT_FILE_SCHEMA.fields],
                       _load_time(ingested_at).alias("_ingested_at"),
                       F.lit(source_file).alias("_source_file"))
