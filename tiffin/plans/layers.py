"""Lazily built bronze, silver and gold frames over one landed data set.

Each layer is built once per instance and only when asked for, so a report
that needs the order fact never builds, say, the normalized silver columns.
Writes go to a warehouse folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import bronze as B
from tiffin.plans import gold as G
from tiffin.plans import silver as S
from tiffin.sources import tables as TB
from tiffin.sources.warehouse import Warehouse


class DeliveryLayers:
    """Bronze, silver and gold views of the data set held in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._warehouse = warehouse

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = Warehouse.fresh(self.spark, "layers")
        return self._warehouse

    def table(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def listing(self) -> DataFrame:
        return self.table(TB.LANDING)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table(TB.LEDGER)

    @cached_property
    def landed_orders(self) -> DataFrame:
        return TB.landed_order_rows(self.spark, self.tables_dir)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return B.bronze_orders(self.landed_orders)

    @cached_property
    def bronze_reviews(self) -> DataFrame:
        return B.bronze_reviews(self.table(TB.REVIEWS))

    @cached_property
    def bronze_restaurants(self) -> DataFrame:
        return B.bronze_restaurants(self.table(TB.RESTAURANTS))

    @cached_property
    def fences(self) -> dict:
        return S.order_fences(self.bronze_orders)

    @cached_property
    def silver_orders_core(self) -> DataFrame:
        return S.silver_orders_core(self.bronze_orders, self.listing, self.fences)

    @cached_property
    def silver_orders(self) -> DataFrame:
        cleaned = self.warehouse.stage("silver_orders_clean", self.silver_orders_core)
        return S.normalize_orders(cleaned)

    @cached_property
    def silver_restaurants(self) -> DataFrame:
        return S.silver_restaurants(self.table(TB.RESTAURANTS))

    @cached_property
    def silver_reviews(self) -> DataFrame:
        return S.silver_reviews(self.table(TB.REVIEWS))

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return G.dim_restaurant(self.silver_restaurants)

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self.silver_orders_core)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return G.fact_orders(self.silver_orders_core, self.silver_restaurants, self.silver_reviews)

    @cached_property
    def daily_summary(self) -> DataFrame:
        return G.daily_summary(self.fact_orders)


#: The same layers stated as SQL common table expressions over the landed
#: tables (views named delivery_orders, landing_files, restaurant_listings and
#: order_reviews). Tests run it in DuckDB to check the Spark plans; quartiles
#: are taken by rank, the value at position ceil(p * n).
LAYERS_SQL_CTES = r"""
bronze AS (
  SELECT order_id, distance_km, weather, traffic_level, time_of_day, vehicle_type, prep_time_min,
         courier_experience_yrs, delivery_time_min, restaurant_id, order_ts, landing_file AS _source_file
  FROM delivery_orders WHERE __BRONZE_WHERE__
),
fence_source AS (
  SELECT distance_km, delivery_time_min FROM delivery_orders WHERE __FENCE_WHERE__
),
dist_ranked AS (
  SELECT distance_km AS v, row_number() OVER (ORDER BY distance_km) AS rn, count(*) OVER () AS n
  FROM fence_source WHERE distance_km IS NOT NULL
),
dt_ranked AS (
  SELECT delivery_time_min AS v, row_number() OVER (ORDER BY delivery_time_min) AS rn, count(*) OVER () AS n
  FROM fence_source WHERE delivery_time_min IS NOT NULL
),
quartiles AS (
  SELECT 'distance_km' AS measure,
         CAST(max(CASE WHEN rn = ceil(0.25 * n) THEN v END) AS DOUBLE) AS q1,
         CAST(max(CASE WHEN rn = ceil(0.75 * n) THEN v END) AS DOUBLE) AS q3,
         CAST(count(*) AS BIGINT) AS non_null
  FROM dist_ranked
  UNION ALL
  SELECT 'delivery_time_min',
         CAST(max(CASE WHEN rn = ceil(0.25 * n) THEN v END) AS DOUBLE),
         CAST(max(CASE WHEN rn = ceil(0.75 * n) THEN v END) AS DOUBLE),
         CAST(count(*) AS BIGINT)
  FROM dt_ranked
),
fence_rows AS (
  SELECT measure, q1, q3, q3 - q1 AS iqr,
         q1 - CAST(1.5 AS DOUBLE) * (q3 - q1) AS lower_fence,
         q3 + CAST(1.5 AS DOUBLE) * (q3 - q1) AS upper_fence
  FROM quartiles
),
fences AS (
  SELECT max(CASE WHEN measure = 'distance_km' THEN lower_fence END) AS d_lo,
         max(CASE WHEN measure = 'distance_km' THEN upper_fence END) AS d_hi,
         max(CASE WHEN measure = 'delivery_time_min' THEN lower_fence END) AS t_lo,
         max(CASE WHEN measure = 'delivery_time_min' THEN upper_fence END) AS t_hi
  FROM fence_rows
),
latest AS (
  SELECT b.*, row_number() OVER (
      PARTITION BY b.order_id
      ORDER BY lf.modified_at DESC NULLS LAST, b._source_file DESC NULLS LAST,
               b.distance_km DESC NULLS LAST, b.weather DESC NULLS LAST, b.traffic_level DESC NULLS LAST,
               b.time_of_day DESC NULLS LAST, b.vehicle_type DESC NULLS LAST,
               b.prep_time_min DESC NULLS LAST, b.courier_experience_yrs DESC NULLS LAST,
               b.delivery_time_min DESC NULLS LAST, b.restaurant_id DESC NULLS LAST,
               b.order_ts DESC NULLS LAST) AS rn,
         count(DISTINCT (b.distance_km, b.weather, b.traffic_level, b.time_of_day, b.vehicle_type,
                         b.prep_time_min, b.courier_experience_yrs, b.delivery_time_min,
                         b.restaurant_id, b.order_ts)) OVER (PARTITION BY b.order_id) AS versions
  FROM bronze b LEFT JOIN landing_files lf ON lf.file_path = b._source_file
),
parsed AS (
  SELECT l.*,
         CASE WHEN regexp_full_match(l.order_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                   AND TRY_CAST(substr(l.order_ts, 12, 2) AS INTEGER) < 24
              THEN TRY_CAST(replace(l.order_ts, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM latest l WHERE l.rn = 1
),
silver_core AS (
  SELECT p.order_id, p.distance_km, coalesce(p.weather, 'Unknown') AS weather,
         coalesce(p.traffic_level, 'Unknown') AS traffic_level, p.time_of_day, p.vehicle_type,
         p.prep_time_min, p.courier_experience_yrs, p.delivery_time_min, p.restaurant_id,
         p.ts AS order_ts, p._source_file, CAST(p.ts AS DATE) AS order_date,
         (p.distance_km < f.d_lo OR p.distance_km > f.d_hi) AS is_distance_outlier,
         (p.delivery_time_min < f.t_lo OR p.delivery_time_min > f.t_hi) AS is_delivery_time_outlier
  FROM parsed p CROSS JOIN fences f
),
ranges AS (
  SELECT min(distance_km) AS d_mn, max(distance_km) AS d_mx,
         min(delivery_time_min) AS t_mn, max(delivery_time_min) AS t_mx,
         min(prep_time_min) AS p_mn, max(prep_time_min) AS p_mx,
         min(courier_experience_yrs) AS c_mn, max(courier_experience_yrs) AS c_mx
  FROM silver_core
),
silver_orders AS (
  SELECT s.*,
    CASE WHEN r.d_mn IS NULL OR r.d_mn = r.d_mx THEN CAST(0 AS DOUBLE)
         ELSE (s.distance_km - r.d_mn) / (r.d_mx - r.d_mn) END AS distance_km_norm,
    CASE WHEN r.t_mn IS NULL OR r.t_mn = r.t_mx THEN CAST(0 AS DOUBLE)
         ELSE CAST(s.delivery_time_min - r.t_mn AS DOUBLE) / (r.t_mx - r.t_mn) END AS delivery_time_min_norm,
    CASE WHEN r.p_mn IS NULL OR r.p_mn = r.p_mx THEN CAST(0 AS DOUBLE)
         ELSE CAST(s.prep_time_min - r.p_mn AS DOUBLE) / (r.p_mx - r.p_mn) END AS prep_time_min_norm,
    CASE WHEN r.c_mn IS NULL OR r.c_mn = r.c_mx THEN CAST(0 AS DOUBLE)
         ELSE (s.courier_experience_yrs - r.c_mn) / (r.c_mx - r.c_mn) END AS courier_experience_yrs_norm
  FROM silver_core s CROSS JOIN ranges r
),
silver_restaurants AS (
  SELECT restaurant_id, name, city, trim(split_part(cuisines, ',', 1), ' ') AS cuisine,
         CAST(cost_for_two AS DOUBLE) AS cost_for_two, has_online_delivery, price_range,
         CAST(aggregate_rating AS DOUBLE) AS aggregate_rating, votes
  FROM (SELECT *, row_number() OVER (
          PARTITION BY restaurant_id
          ORDER BY votes DESC NULLS LAST, name DESC NULLS LAST, city DESC NULLS LAST,
                   cuisines DESC NULLS LAST, cost_for_two DESC NULLS LAST,
                   has_online_delivery DESC NULLS LAST, price_range DESC NULLS LAST,
                   aggregate_rating DESC NULLS LAST) AS rn
        FROM restaurant_listings) WHERE rn = 1
),
silver_reviews AS (
  SELECT review_id, order_id, review_text,
         CAST(CASE WHEN lower(trim(liked, ' ')) IN ('yes', 'true', '1', 'liked') THEN 1
                   WHEN lower(trim(liked, ' ')) IN ('no', 'false', '0', 'not liked') THEN 0 END AS INTEGER) AS liked,
         lower(trim(review_text, ' ')) AS review_text_clean
  FROM (SELECT *, row_number() OVER (
          PARTITION BY review_id
          ORDER BY order_id DESC NULLS LAST, review_text DESC NULLS LAST, liked DESC NULLS LAST) AS rn
        FROM order_reviews) WHERE rn = 1
),
dim_restaurant AS (
  SELECT restaurant_id, name, city, cuisine, cost_for_two, aggregate_rating, votes,
         has_online_delivery, price_range
  FROM silver_restaurants
),
dim_date AS (
  SELECT order_date,
         CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
         dayname(order_date) AS day_name, CAST(month(order_date) AS INTEGER) AS month,
         dayofweek(order_date) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT order_date FROM silver_core WHERE order_date IS NOT NULL)
),
fact_orders AS (
  SELECT o.order_id, o.restaurant_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
         o.distance_km, o.delivery_time_min, o.prep_time_min, o.courier_experience_yrs, o.weather,
         o.traffic_level, o.vehicle_type, o.time_of_day, r.city, r.cuisine, v.liked,
         o.is_distance_outlier, o.is_delivery_time_outlier
  FROM silver_core o
  LEFT JOIN silver_restaurants r ON r.restaurant_id = o.restaurant_id
  LEFT JOIN silver_reviews v ON v.order_id = o.order_id
),
daily_summary AS (
  SELECT date_key, count(*) AS total_orders,
         round(avg(delivery_time_min), 1) AS avg_delivery_time_min,
         round(avg(distance_km), 1) AS avg_distance_km,
         round(avg(liked) * 100, 1) AS pct_liked
  FROM fact_orders GROUP BY date_key
)
"""


#: Row filters on delivery_orders: all '.csv' files, files the ledger recorded, files it lacks.
ALL_CSV_ROWS = "landing_file LIKE '%.csv'"
RECORDED_ROWS = "landing_file LIKE '%.csv' AND landing_file IN (SELECT file_path FROM file_ledger)"
UNRECORDED_ROWS = "landing_file LIKE '%.csv' AND landing_file NOT IN (SELECT file_path FROM file_ledger)"


def layers_sql(select: str, bronze_where: str = ALL_CSV_ROWS, fence_where: str | None = None) -> str:
    """A statement over the layer CTEs above.

    ``bronze_where`` picks the order rows that are cleaned and deduplicated,
    ``fence_where`` the rows the quartile fences come from (default: the same).
    """
    ctes = (LAYERS_SQL_CTES.replace("__BRONZE_WHERE__", bronze_where)
            .replace("__FENCE_WHERE__", fence_where or bronze_where))
    return "WITH " + ctes + "\n" + select
