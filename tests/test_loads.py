"""Load jobs: full load, incremental runs, reprocessing and replay against reference SQL and laws."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same, normalized_rows
from tiffin.plans import loads
from tiffin.plans.layers import DeliveryLayers
from tiffin.plans.gold import daily_summary

CASES = [
    ("full_load", loads.run_full_load, loads.FULL_LOAD_SQL),
    ("refresh_gold", loads.run_refresh_gold, loads.REFRESH_GOLD_SQL),
    ("reprocess_silver", loads.run_reprocess_silver, loads.REPROCESS_SILVER_SQL),
    ("layer_row_counts", loads.run_layer_row_counts, loads.LAYER_ROW_COUNTS_SQL),
    ("incremental_silver", loads.run_incremental_silver, loads.INCREMENTAL_SILVER_SQL),
    ("incremental_load", loads.run_incremental_load, loads.INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_sql(spark, data_root, scale, name, run, sql):
    tables = f"{data_root}/{scale}"
    assert_same(run(spark, tables), sql, tables)


def test_incremental_bronze_appends_new_files_once(spark, sf01):
    rows = loads.run_incremental_bronze(spark, sf01)
    sql = ("SELECT o.* EXCLUDE (landing_file), o.landing_file AS _source_file FROM delivery_orders o "
           "WHERE landing_file LIKE '%.csv' AND landing_file NOT IN (SELECT file_path FROM file_ledger)")
    assert_same(rows.drop("_ingested_at"), sql, sf01)
    assert rows.select("_ingested_at").distinct().count() == 1


def test_record_processed_files_appends_after_ledger(spark, sf01):
    ledger = loads.run_record_processed_files(spark, sf01)
    sql = ("SELECT file_path, 0 AS batch_id FROM file_ledger UNION ALL "
           "SELECT file_path, 1 FROM landing_files WHERE file_path LIKE '%.csv' "
           "AND file_path NOT IN (SELECT file_path FROM file_ledger)")
    assert_same(ledger.select("file_path", "batch_id"), sql, sf01)
    new_times = ledger.where(F.col("batch_id") == 1).select("processed_at").distinct().count()
    assert new_times == 1


def test_replay_summary_equals_full_load(spark, sf01):
    silver = loads.run_replay_daily_batches(spark, sf01)
    assert silver.count() == silver.select("order_id").distinct().count() + 0
    lay = DeliveryLayers(spark, sf01)
    replayed = (lay.silver_orders_core.drop("is_distance_outlier", "is_delivery_time_outlier")
                .join(silver.select("order_id", "is_distance_outlier", "is_delivery_time_outlier"),
                      on=lay.silver_orders_core["order_id"].eqNullSafe(silver["order_id"]))
                .drop(silver["order_id"]))
    from tiffin.plans.gold import fact_orders
    fact = fact_orders(replayed, lay.silver_restaurants, lay.silver_reviews)
    got = normalized_rows([tuple(r) for r in daily_summary(fact).collect()])
    want = normalized_rows([tuple(r) for r in lay.daily_summary.collect()])
    assert got == want
    # Same keys and files as a full dedup.
    keys = normalized_rows([tuple(r) for r in silver.select("order_id", "_source_file", "order_date").collect()])
    full = normalized_rows([tuple(r) for r in lay.silver_orders_core.select("order_id", "_source_file", "order_date").collect()])
    assert keys == full
