"""Silver layer: one clean row per order, restaurant and review.

Orders are deduplicated to the latest arrival (by the landing file's
modification time, then its path, then the row values), their text timestamp
is parsed, outliers are flagged by IQR fences computed over all of bronze,
missing weather and traffic become 'Unknown', and four measures are min-max
normalized over the deduplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.columns import (UNKNOWN, clean_text, parse_liked,
                                      parse_local_timestamp, primary_cuisine)
from tiffin.operators.cleaning import (column_ranges, flag_outside, iqr_fences,
                                       minmax_normalize)
from tiffin.operators.dedup import latest_per_key
from tiffin.schemas import (FLAGGED_MEASURES, MEASURES, ORDER_COLUMNS,
                            SILVER_ORDER_COLUMNS)

_VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def with_file_times(rows: DataFrame, listing: DataFrame, file_col: str = "_source_file") -> DataFrame:
    """Attach each row's landing-file modification time (NULL for an unlisted file)."""
    times = listing.select(F.col("file_path").alias("_lf_path"),
                           F.col("modified_at").alias("_file_modified_at"))
    return rows.join(times, rows[file_col] == times["_lf_path"], "left").drop("_lf_path")


def latest_order_rows(bronze: DataFrame, listing: DataFrame, count_versions: bool = False) -> DataFrame:
    """One bronze row per order_id (NULL is one key): the latest arrival.

    Latest means from the file with the latest modification time, then the
    greatest path; remaining ties go to the greatest row by the other columns
    in table order, each descending with NULLs last.
    """
    timed = with_file_times(bronze, listing)
    return latest_per_key(
        timed, "order_id",
        order_by=["_file_modified_at", "_source_file"] + _VALUE_COLUMNS,
        keep=_VALUE_COLUMNS + ["_source_file"],
        count_versions=_VALUE_COLUMNS if count_versions else None,
    )


def order_fences(bronze: DataFrame) -> dict:
    """Exact IQR fences ``{measure: (lo, hi)}`` for distance and delivery time over bronze."""
    fences = iqr_fences(bronze, list(FLAGGED_MEASURES))
    return {c: (v[2], v[3]) for c, v in fences.items()}


def clean_order_rows(deduped: DataFrame, fences: dict) -> DataFrame:
    """Parse time, flag outliers and fill categories on deduplicated rows (no normalization)."""
    ts = parse_local_timestamp("order_ts")
    out = deduped.withColumns({"order_ts": ts}).withColumn("order_date", F.to_date("order_ts"))
    out = flag_outside(out, fences, FLAGGED_MEASURES)
    return out.fillna({"weather": UNKNOWN, "traffic_level": UNKNOWN})


def silver_orders_core(bronze: DataFrame, listing: DataFrame, fences: dict | None = None) -> DataFrame:
    """Deduplicated, parsed, flagged and filled orders, without the _norm columns.

    Everything downstream of silver that does not need normalized values (the
    fact and every report) reads this lazy plan directly.
    """
    if fences is None:
        fences = order_fences(bronze)
    cleaned = clean_order_rows(latest_order_rows(bronze, listing), fences)
    return cleaned.select(*[c for c in SILVER_ORDER_COLUMNS if not c.endswith("_norm")])


def normalize_orders(cleaned: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Add the four _norm columns, scaled by ``ranges`` or by the frame's own min and max."""
    if ranges is None:
        ranges = column_ranges(cleaned, MEASURES)
    return minmax_normalize(cleaned, ranges).select(*SILVER_ORDER_COLUMNS)


def silver_orders(bronze: DataFrame, listing: DataFrame, stage, fences: dict | None = None) -> DataFrame:
    """Full silver orders; ``stage`` stores the cleaned rows once before normalizing."""
    cleaned = stage("silver_orders_clean", silver_orders_core(bronze, listing, fences))
    return normalize_orders(cleaned)


def silver_restaurants(bronze_restaurants: DataFrame) -> DataFrame:
    """One row per restaurant_id: the listing with the most votes (NULL lowest).

    Remaining ties go to the greatest by the other columns in table order. The
    main cuisine is the first comma-separated item; cost and rating become doubles.
    """
    others = ["name", "city", "cuisines", "cost_for_two", "has_online_delivery",
              "price_range", "aggregate_rating"]
    best = latest_per_key(bronze_restaurants, "restaurant_id",
                          order_by=["votes"] + others, keep=others + ["votes"])
    return best.select(
        "restaurant_id", "name", "city",
        primary_cuisine("cuisines").alias("cuisine"),
        F.col("cost_for_two").cast("double").alias("cost_for_two"),
        "has_online_delivery", "price_range",
        F.col("aggregate_rating").cast("double").alias("aggregate_rating"),
        "votes")


def silver_reviews(bronze_reviews: DataFrame) -> DataFrame:
    """One row per review_id with the label parsed to 1 / 0 / NULL and cleaned text."""
    best = latest_per_key(bronze_reviews, "review_id",
                          order_by=["order_id", "review_text", "liked"],
                          keep=["order_id", "review_text", "liked"])
    return with_clean_text(best.withColumn("liked", parse_liked("liked")))


def with_clean_text(reviews: DataFrame) -> DataFrame:
    """Silver reviews from their other columns."""
    return reviews.select("review_id", "order_id", "review_text", "liked",
                          clean_text("review_text").alias("review_text_clean"))


def renewed_reviews(silver: DataFrame, bronze_reviews: DataFrame) -> DataFrame:
    """Silver reviews, without their cleaned text, after a newer export: its reviews replace those of the same id.

    ``_changed`` marks reviews that are new or differ from before, ``_old_order_id`` is the order they
    had then. Both versions are grouped in one pass, and the newer one chosen as in :func:`silver_reviews`.
    """
    values = ["order_id", "review_text", "liked"]
    newer = bronze_reviews.select("review_id", F.struct(*values).alias("newer"))
    both = newer.unionByName(silver.select("review_id", F.struct(*values).alias("older")), allowMissingColumns=True)
    best = both.groupBy("review_id").agg(F.max("newer").alias("newer"), F.max("older").alias("older"))
    parsed = F.struct("newer.order_id", "newer.review_text", parse_liked("newer.liked").alias("liked"))
    now = F.when(F.col("newer").isNull(), F.col("older")).otherwise(parsed)
    return (best.withColumn("now", now)
            .select("review_id", "now.*", F.col("older.order_id").alias("_old_order_id"),
                    (~F.col("now").eqNullSafe(F.col("older"))).alias("_changed")))
