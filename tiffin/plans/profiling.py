"""Data-quality profiles of the landed orders, reviews and files.

These are the checks a load runs before trusting its input: NULL rates,
quartile fences and how many rows they cut, value ranges, how labels parse,
which files repeat rows or carry unparseable times, how late rows arrive,
which orders were sent in several versions, and how the ledger reconciles
with the landing folder. Each is a single aggregate over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.columns import (is_csv_path, parse_liked, parse_local_timestamp,
                                      utc_date)
from tiffin.operators.cleaning import column_ranges, iqr_fences, null_fractions
from tiffin.operators.quantiles import approx_quantiles
from tiffin.plans.incremental import new_landing_files
from tiffin.plans.layers import DeliveryLayers, layers_sql
from tiffin.plans.silver import latest_order_rows
from tiffin.schemas import FLAGGED_MEASURES, MEASURES, ORDER_COLUMNS
from tiffin.sources import tables as TB

_VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def null_rate_report(bronze: DataFrame) -> DataFrame:
    """Fraction of NULLs per source column of bronze orders, lineage left out."""
    return null_fractions(bronze, [c for c in bronze.columns if not c.startswith("_")])


def fence_report(bronze: DataFrame) -> DataFrame:
    """Exact quartiles, IQR fences and the number of rows strictly beyond each fence."""
    fences = iqr_fences(bronze, list(FLAGGED_MEASURES))
    aggs = []
    for i, c in enumerate(FLAGGED_MEASURES):
        _, _, lo, hi = fences[c]
        below = F.count_if(F.col(c) < F.lit(lo)) if lo is not None else F.lit(0)
        above = F.count_if(F.col(c) > F.lit(hi)) if hi is not None else F.lit(0)
        aggs += [below.cast("long").alias(f"b{i}"), above.cast("long").alias(f"a{i}")]
    counts = bronze.agg(*aggs).first()
    rows = []
    for i, c in enumerate(FLAGGED_MEASURES):
        q1, q3, lo, hi = fences[c]
        rows.append((c, q1, q3, None if q1 is None else q3 - q1, lo, hi, counts[f"b{i}"], counts[f"a{i}"]))
    return bronze.sparkSession.createDataFrame(
        rows, "measure string, q1 double, q3 double, iqr double, lower_fence double, "
              "upper_fence double, rows_below bigint, rows_above bigint")


def exact_quartiles(bronze: DataFrame) -> DataFrame:
    """Exact lower quartiles (no interpolation) and non-NULL counts per fenced measure."""
    fences = iqr_fences(bronze, list(FLAGGED_MEASURES))
    counts = bronze.agg(*[F.count(c).alias(c) for c in FLAGGED_MEASURES]).first()
    rows = [(c, fences[c][0], fences[c][1], counts[c]) for c in FLAGGED_MEASURES]
    return bronze.sparkSession.createDataFrame(rows, "measure string, p25 double, p75 double, non_null bigint")


def approx_quartile_report(bronze: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Sketch quartiles of distance and delivery time (one row, doubles)."""
    est = approx_quantiles(bronze, list(FLAGGED_MEASURES), [0.25, 0.75], rank_error)
    return est.select(*[F.col(c).cast("double").alias(c) for c in est.columns])


def column_range_report(silver: DataFrame) -> DataFrame:
    """Minimum, maximum and non-NULL count of the four normalized measures."""
    ranges = column_ranges(silver, MEASURES)
    rows = []
    for c in MEASURES:
        mn, mx, n = ranges[c]
        rows.append((c, None if mn is None else float(mn), None if mx is None else float(mx), n,
                     mn is None or mn == mx))
    return silver.sparkSession.createDataFrame(
        rows, "measure string, min_value double, max_value double, non_null bigint, is_constant boolean")


def distinct_restaurants_ordered(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """How many distinct restaurants got orders, listed or not, and orders with no restaurant."""
    known = listings.select("restaurant_id").distinct().withColumn("_listed", F.lit(True))
    ordered = landed.where(F.col("restaurant_id").isNotNull()).select("restaurant_id").distinct()
    tagged = ordered.join(known, "restaurant_id", "left")
    counts = tagged.agg(F.count(F.lit(1)).alias("restaurants_ordered"),
                        F.count_if(F.col("_listed").isNotNull()).alias("listed")).first()
    no_restaurant = (landed.where(F.col("restaurant_id").isNull() & F.col("order_id").isNotNull())
                     .select("order_id").distinct().count())
    row = (counts["restaurants_ordered"], counts["listed"],
           counts["restaurants_ordered"] - counts["listed"], no_restaurant)
    return landed.sparkSession.createDataFrame(
        [row], "restaurants_ordered bigint, listed_restaurants_ordered bigint, "
               "unlisted_restaurants_ordered bigint, orders_without_restaurant bigint")


def label_parse_report(reviews: DataFrame) -> DataFrame:
    """Each raw label spelling, how it parses and how often it occurs."""
    return reviews.groupBy(F.col("liked").alias("raw_liked")).agg(
        F.count(F.lit(1)).alias("reviews")).select(
        "raw_liked", parse_liked("raw_liked").alias("parsed"), "reviews")


def dedup_orders(bronze: DataFrame, listing: DataFrame) -> DataFrame:
    """The latest row per order_id with the number of distinct versions it had."""
    latest = latest_order_rows(bronze, listing, count_versions=True)
    return latest.select(*ORDER_COLUMNS, F.col("_source_file").alias("landing_file"), "versions")


def file_quality_report(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """Per landed file: repeated rows, missing keys, bad times and unknown restaurants."""
    known = listings.select("restaurant_id").distinct().withColumn("_listed", F.lit(True))
    tagged = landed.join(known, "restaurant_id", "left")
    # Identical rows within a file: collapse them first, so a file's repeats count once per group.
    # Nearly all rows differ, so they are dealt out before they are grouped: a task that reads a large
    # part of the table would otherwise hold all of its rows.
    groups = tagged.repartition("landing_file", *ORDER_COLUMNS).groupBy("landing_file", *ORDER_COLUMNS, "_listed").agg(F.count(F.lit(1)).alias("_n"))
    bad_ts = parse_local_timestamp("order_ts").isNull()
    return groups.groupBy("landing_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("order_id").isNull(), F.col("_n")).otherwise(0)).alias("null_order_id"),
        F.sum(F.when(bad_ts, F.col("_n")).otherwise(0)).alias("bad_order_ts"),
        F.sum(F.when(F.col("restaurant_id").isNull(), F.col("_n")).otherwise(0)).alias("null_restaurant"),
        F.sum(F.when(F.col("restaurant_id").isNotNull() & F.col("_listed").isNull(), F.col("_n"))
              .otherwise(0)).alias("unlisted_restaurant"),
    ).select("landing_file", *[F.col(c).cast("long").alias(c) for c in
                               ["rows", "repeated_rows", "null_order_id", "bad_order_ts",
                                "null_restaurant", "unlisted_restaurant"]])


def late_arrival_report(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Per listed '.csv' file: rows, unparsed rows, rows two or more days late, lag and date span."""
    files = listing.where(is_csv_path("file_path")).select("file_path", "modified_at")
    rows = landed.select(F.col("landing_file").alias("file_path"),
                         F.to_date(parse_local_timestamp("order_ts")).alias("_d"))
    per_file = (rows.join(files.select("file_path", utc_date("modified_at").alias("_arrived")), "file_path")
                .withColumn("_lag", F.datediff("_arrived", "_d"))
                .groupBy("file_path").agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("_d").isNull()).alias("unparsed_rows"),
                    F.count_if(F.col("_lag") >= 2).alias("late_rows"),
                    F.max("_lag").alias("max_lag_days"),
                    F.min("_d").alias("min_order_date"),
                    F.max("_d").alias("max_order_date")))
    return files.join(per_file, "file_path", "left").select(
        "file_path", "modified_at",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("unparsed_rows", F.lit(0)).cast("long").alias("unparsed_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
        "min_order_date", "max_order_date")


def ledger_audit(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the ledger with the landing folder, one row per path in either."""
    recorded = ledger.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("times_recorded"), F.max("processed_at").alias("last_processed_at"))
    listed = listing.select("file_path", "modified_at", F.lit(True).alias("_listed"))
    both = listed.join(recorded, "file_path", "full")
    status = (F.when(F.col("_listed").isNull(), F.lit("deleted"))
              .when(~is_csv_path("file_path"), F.lit("ignored"))
              .when(F.col("times_recorded").isNull(), F.lit("new"))
              .when(F.col("modified_at") > F.col("last_processed_at"), F.lit("changed_after_load"))
              .otherwise(F.lit("loaded")))
    return both.select("file_path",
                       F.coalesce("times_recorded", F.lit(0)).cast("long").alias("times_recorded"),
                       "last_processed_at", "modified_at", status.alias("status"))


def order_versions(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Orders sent in two or more distinct versions, with their first and last files.

    Versions are distinct rows (all columns but the file). The first and last
    file come from the file's modification time, then path; ``day_changed``
    compares the parsed order dates of the rows in those two files.
    """
    times = listing.select(F.col("file_path").alias("landing_file"), "modified_at")
    rows = (landed.where(F.col("order_id").isNotNull())
            .join(times, "landing_file", "left")
            .withColumn("_d", F.to_date(parse_local_timestamp("order_ts"))))
    version = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    # Per (order, file): how many versions the file holds, and the date when it holds one.
    per_file = rows.groupBy("order_id", "landing_file", "modified_at").agg(
        F.count_distinct(version).alias("_file_versions"),
        F.max("_d").alias("_d"),
        F.count_if(F.col("_d").isNull()).alias("_unparsed"))
    per_order_versions = rows.groupBy("order_id").agg(F.count_distinct(version).alias("versions"))
    file_key = F.struct(F.col("modified_at"), F.col("landing_file"))
    summary = per_file.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by(F.struct("landing_file", "_file_versions", "_d", "_unparsed"), file_key).alias("_first"),
        F.max_by(F.struct("landing_file", "_file_versions", "_d", "_unparsed"), file_key).alias("_last"))
    out = per_order_versions.where(F.col("versions") >= 2).join(summary, "order_id")
    first, last = F.col("_first"), F.col("_last")
    undetermined = ((first["_file_versions"] > 1) | (last["_file_versions"] > 1)
                    | (first["_unparsed"] > 0) | (last["_unparsed"] > 0))
    return out.select(
        "order_id", "versions", F.col("files").cast("long").alias("files"),
        first["landing_file"].alias("first_file"), last["landing_file"].alias("last_file"),
        F.when(undetermined, F.lit(None).cast("boolean"))
        .otherwise(first["_d"] != last["_d"]).alias("day_changed"))


def discover_new_files(listing: DataFrame, ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Listed '.csv' paths the ledger has not recorded, ranked by arrival, with their row counts."""
    new = new_landing_files(listing, ledger)
    counts = (landed.select(F.col("landing_file").alias("file_path")).join(new.select("file_path"), "file_path", "left_semi")
              .groupBy("file_path").agg(F.count(F.lit(1)).alias("_rows")))
    ranked = new.join(counts, "file_path", "left")
    order = Window.orderBy(F.col("modified_at"), F.col("file_path"))
    return ranked.select("file_path", "modified_at",
                         F.coalesce("_rows", F.lit(0)).cast("long").alias("data_rows"),
                         F.row_number().over(order).cast("int").alias("arrival_rank"))


# ---- jobs -------------------------------------------------------------------------

def run_null_rate_report(spark, tables_dir):
    return null_rate_report(DeliveryLayers(spark, tables_dir).landed_orders.select(*ORDER_COLUMNS))


def run_iqr_fences(spark, tables_dir):
    return fence_report(DeliveryLayers(spark, tables_dir).landed_orders)


def run_exact_quartiles(spark, tables_dir):
    return exact_quartiles(DeliveryLayers(spark, tables_dir).landed_orders)


def run_approx_quartiles(spark, tables_dir):
    return approx_quartile_report(DeliveryLayers(spark, tables_dir).landed_orders)


def run_column_ranges(spark, tables_dir):
    return column_range_report(DeliveryLayers(spark, tables_dir).silver_orders_core)


def run_distinct_restaurants_ordered(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return distinct_restaurants_ordered(lay.landed_orders, lay.table(TB.RESTAURANTS))


def run_label_parse_report(spark, tables_dir):
    return label_parse_report(DeliveryLayers(spark, tables_dir).table(TB.REVIEWS))


def run_dedup_orders(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return dedup_orders(lay.bronze_orders, lay.listing)


def run_file_quality_report(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return file_quality_report(lay.landed_orders, lay.table(TB.RESTAURANTS))


def run_late_arrival_report(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return late_arrival_report(lay.landed_orders, lay.listing)


def run_ledger_audit(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return ledger_audit(lay.listing, lay.ledger)


def run_order_versions(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return order_versions(lay.landed_orders, lay.listing)


def run_discover_new_files(spark, tables_dir):
    lay = DeliveryLayers(spark, tables_dir)
    return discover_new_files(lay.listing, lay.ledger, lay.table(TB.ORDERS))


# ---- reference SQL ---------------------------------------------------------------

NULL_RATE_REPORT_SQL = layers_sql("""
SELECT """ + ",\n       ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS {c}" for c in ORDER_COLUMNS
) + """
FROM bronze HAVING count(*) > 0""")

IQR_FENCES_SQL = layers_sql("""
SELECT f.measure, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       (SELECT count(*) FROM bronze b WHERE CASE f.measure WHEN 'distance_km' THEN b.distance_km
                                                 ELSE b.delivery_time_min END < f.lower_fence) AS rows_below,
       (SELECT count(*) FROM bronze b WHERE CASE f.measure WHEN 'distance_km' THEN b.distance_km
                                                 ELSE b.delivery_time_min END > f.upper_fence) AS rows_above
FROM fence_rows f""")

EXACT_QUARTILES_SQL = layers_sql("SELECT measure, q1 AS p25, q3 AS p75, non_null FROM quartiles")

COLUMN_RANGES_SQL = layers_sql("""
SELECT 'distance_km' AS measure, CAST(min(distance_km) AS DOUBLE) AS min_value,
       CAST(max(distance_km) AS DOUBLE) AS max_value, count(distance_km) AS non_null,
       coalesce(min(distance_km) = max(distance_km), true) AS is_constant FROM silver_core
UNION ALL SELECT 'delivery_time_min', min(delivery_time_min), max(delivery_time_min), count(delivery_time_min),
       coalesce(min(delivery_time_min) = max(delivery_time_min), true) FROM silver_core
UNION ALL SELECT 'prep_time_min', min(prep_time_min), max(prep_time_min), count(prep_time_min),
       coalesce(min(prep_time_min) = max(prep_time_min), true) FROM silver_core
UNION ALL SELECT 'courier_experience_yrs', min(courier_experience_yrs), max(courier_experience_yrs),
       count(courier_experience_yrs),
       coalesce(min(courier_experience_yrs) = max(courier_experience_yrs), true) FROM silver_core""")

DISTINCT_RESTAURANTS_ORDERED_SQL = layers_sql("""
SELECT count(DISTINCT restaurant_id) AS restaurants_ordered,
       count(DISTINCT restaurant_id) FILTER (WHERE restaurant_id IN (SELECT restaurant_id FROM restaurant_listings))
         AS listed_restaurants_ordered,
       count(DISTINCT restaurant_id) FILTER (WHERE restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_listings))
         AS unlisted_restaurants_ordered,
       count(DISTINCT order_id) FILTER (WHERE restaurant_id IS NULL) AS orders_without_restaurant
FROM bronze""")

LABEL_PARSE_REPORT_SQL = """
SELECT liked AS raw_liked,
       CAST(CASE WHEN lower(trim(liked, ' ')) IN ('yes', 'true', '1', 'liked') THEN 1
                 WHEN lower(trim(liked, ' ')) IN ('no', 'false', '0', 'not liked') THEN 0 END AS INTEGER) AS parsed,
       count(*) AS reviews
FROM order_reviews GROUP BY liked"""

DEDUP_ORDERS_SQL = layers_sql("""
SELECT order_id, distance_km, weather, traffic_level, time_of_day, vehicle_type, prep_time_min,
       courier_experience_yrs, delivery_time_min, restaurant_id, order_ts, _source_file AS landing_file,
       versions
FROM latest WHERE rn = 1""")

FILE_QUALITY_REPORT_SQL = r"""
WITH rows AS (
  SELECT *, row_number() OVER (PARTITION BY landing_file, order_id, distance_km, weather, traffic_level,
             time_of_day, vehicle_type, prep_time_min, courier_experience_yrs, delivery_time_min,
             restaurant_id, order_ts) AS dup
  FROM delivery_orders WHERE landing_file LIKE '%.csv')
SELECT landing_file, count(*) AS rows, count(*) FILTER (WHERE dup > 1) AS repeated_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
           AND TRY_CAST(substr(order_ts, 12, 2) AS INTEGER) < 24
           AND TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_order_ts,
       count(*) FILTER (WHERE restaurant_id IS NULL) AS null_restaurant,
       count(*) FILTER (WHERE restaurant_id IS NOT NULL
                        AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_listings)) AS unlisted_restaurant
FROM rows GROUP BY landing_file"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH files AS (SELECT file_path, modified_at FROM landing_files WHERE file_path LIKE '%.csv'),
rows AS (
  SELECT landing_file AS file_path,
         CAST(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                        AND TRY_CAST(substr(order_ts, 12, 2) AS INTEGER) < 24
                   THEN TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS DATE) AS d
  FROM delivery_orders)
SELECT f.file_path, f.modified_at, count(r.file_path) AS rows,
       count(r.file_path) FILTER (WHERE r.d IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', f.modified_at) AS DATE) - r.d >= 2) AS late_rows,
       CAST(max(CAST(timezone('UTC', f.modified_at) AS DATE) - r.d) AS INTEGER) AS max_lag_days,
       min(r.d) AS min_order_date, max(r.d) AS max_order_date
FROM files f LEFT JOIN rows r ON r.file_path = f.file_path
GROUP BY f.file_path, f.modified_at"""

LEDGER_AUDIT_SQL = """
WITH rec AS (SELECT file_path, count(*) AS times_recorded, max(processed_at) AS last_processed_at
             FROM file_ledger GROUP BY file_path)
SELECT coalesce(l.file_path, r.file_path) AS file_path, coalesce(r.times_recorded, 0) AS times_recorded,
       r.last_processed_at, l.modified_at,
       CASE WHEN l.file_path IS NULL THEN 'deleted'
            WHEN NOT (l.file_path LIKE '%.csv') THEN 'ignored'
            WHEN r.file_path IS NULL THEN 'new'
            WHEN l.modified_at > r.last_processed_at THEN 'changed_after_load'
            ELSE 'loaded' END AS status
FROM landing_files l FULL JOIN rec r ON r.file_path = l.file_path"""

DISCOVER_NEW_FILES_SQL = """
SELECT l.file_path, l.modified_at,
       (SELECT count(*) FROM delivery_orders o WHERE o.landing_file = l.file_path) AS data_rows,
       CAST(row_number() OVER (ORDER BY l.modified_at, l.file_path) AS INTEGER) AS arrival_rank
FROM landing_files l
WHERE l.file_path LIKE '%.csv' AND l.file_path NOT IN (SELECT file_path FROM file_ledger)"""

_VERSION = "(distance_km, weather, traffic_level, time_of_day, vehicle_type, prep_time_min, " \
           "courier_experience_yrs, delivery_time_min, restaurant_id, order_ts)"

ORDER_VERSIONS_SQL = r"""
WITH rows AS (
  SELECT o.*, lf.modified_at,
         CAST(CASE WHEN regexp_full_match(o.order_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                        AND TRY_CAST(substr(o.order_ts, 12, 2) AS INTEGER) < 24
                   THEN TRY_CAST(replace(o.order_ts, 'T', ' ') AS TIMESTAMP) END AS DATE) AS d
  FROM delivery_orders o LEFT JOIN landing_files lf ON lf.file_path = o.landing_file
  WHERE o.landing_file LIKE '%.csv' AND o.order_id IS NOT NULL),
versions AS (
  SELECT order_id, count(DISTINCT """ + _VERSION + """) AS versions, count(DISTINCT landing_file) AS files
  FROM rows GROUP BY order_id HAVING count(DISTINCT """ + _VERSION + """) >= 2),
per_file AS (
  SELECT order_id, landing_file, modified_at, count(DISTINCT """ + _VERSION + """) AS fv, max(d) AS d,
         count(*) FILTER (WHERE d IS NULL) AS unparsed
  FROM rows GROUP BY order_id, landing_file, modified_at),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at NULLS FIRST, landing_file) AS r_first,
            row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC NULLS LAST, landing_file DESC) AS r_last
  FROM per_file)
SELECT v.order_id, v.versions, v.files, f.landing_file AS first_file, l.landing_file AS last_file,
       CASE WHEN f.fv > 1 OR l.fv > 1 OR f.unparsed > 0 OR l.unparsed > 0 THEN NULL ELSE f.d <> l.d END AS day_changed
FROM versions v
JOIN ranked f ON f.order_id = v.order_id AND f.r_first = 1
JOIN ranked l ON l.order_id = v.order_id AND l.r_last = 1"""
