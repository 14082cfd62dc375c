"""Loads shuffle and store order rows no more often than they have to."""

import pytest

from tiffin.plans import loads
from tiffin.plans import pipelines as P
from tiffin.plans import silver as S
from tiffin.schemas import ORDER_COLUMNS
from tiffin.sources import tables as TB
from tiffin.sources.warehouse import Warehouse


def staged_plans(wh, monkeypatch) -> dict:
    """The plans of intermediate results by name, filled while loads write them."""
    plans, stage_at = {}, wh.stage_at

    def noted(name, df):
        plans[name] = df._jdf.queryExecution().toString()
        return stage_at(name, df)

    monkeypatch.setattr(wh, "stage_at", noted)
    return plans


@pytest.fixture
def first_load(spark, tmp_path, monkeypatch):
    """Two orders (made up for the test) loaded from a folder that also holds a large file of another kind."""
    folder = tmp_path / "landing" / "orders"
    folder.mkdir(parents=True)
    orders = [{"order_id": "1", "distance_km": "2.0"}, {"order_id": "2", "distance_km": "4.0"}]
    lines = [",".join(ORDER_COLUMNS), *[",".join(o.get(c, "") for c in ORDER_COLUMNS) for o in orders]]
    (folder / "a.csv").write_text("\n".join(lines) + "\n")
    with open(folder / "upload.log", "wb") as log:
        log.truncate(64 << 20)
    jobs = P.landing_loads(spark, str(tmp_path), Warehouse.fresh(spark, "first-load"))
    plans = staged_plans(jobs.wh, monkeypatch)
    jobs.load_new_files(with_gold=False)
    return jobs, plans


def test_orders_are_not_shuffled_to_learn_when_their_file_arrived(first_load):
    _, plans = first_load
    assert "BroadcastHashJoin" in plans["silver_batch"] and "SortMergeJoin" not in plans["silver_batch"]


def test_first_orders_are_stored_once_before_silver(first_load):
    jobs, plans = first_load
    assert [name for name in plans if name.startswith("silver")] == ["silver_batch"]
    silver = jobs.wh.read(P.SILVER_ORDERS).orderBy("order_id")
    assert [tuple(r) for r in silver.select("order_id", "distance_km_norm").collect()] == [(1, 0.0), (2, 1.0)]


def test_withdrawn_files_store_the_other_orders_once_before_silver(spark, sf001, monkeypatch):
    jobs = loads.table_loads(spark, sf001)
    jobs.full_load()
    plans = staged_plans(jobs.wh, monkeypatch)
    jobs.withdraw_files(TB.read_table(spark, sf001, TB.LANDING).where("file_path like '%corrections%'"))
    assert [name for name in plans if name.startswith("silver")] == ["silver_next"]


def test_the_first_fact_takes_review_labels_from_the_stored_orders(spark, sf001, monkeypatch):
    jobs = loads.table_loads(spark, sf001)
    read, overwrite = {}, jobs.wh.overwrite

    def noted(name, df, *partition_by):
        read[name] = " ".join(df.inputFiles())
        return overwrite(name, df, *partition_by)

    monkeypatch.setattr(jobs.wh, "overwrite", noted)
    jobs.full_load()
    assert "silver_orders_clean" in read[P.FACT] and P.SILVER_REVIEWS not in read[P.FACT]
    fact, silver = jobs.wh.read(P.FACT), jobs.wh.read(P.SILVER_ORDERS)
    assert silver.count() == silver.select("order_id").distinct().count()
    joined = silver.join(jobs.wh.read(P.SILVER_REVIEWS), "order_id", "left").select("order_id", "liked")
    assert joined.count() > silver.count()  # some orders have several reviews
    assert fact.select("order_id", "liked").exceptAll(joined).isEmpty() and fact.count() == joined.count()


def test_an_upsert_looks_up_only_the_orders_that_it_replaces(first_load, tmp_path, monkeypatch):
    jobs, _ = first_load
    read, stage_at = {}, jobs.wh.stage_at

    def noted(name, df):
        read[name] = " ".join(df.inputFiles())
        return stage_at(name, df)

    monkeypatch.setattr(jobs.wh, "stage_at", noted)
    orders = [{"order_id": "2", "distance_km": "5.0"}, {"order_id": "3", "distance_km": "6.0"}]  # made up for the test
    lines = [",".join(ORDER_COLUMNS), *[",".join(o.get(c, "") for c in ORDER_COLUMNS) for o in orders]]
    (tmp_path / "landing" / "orders" / "b.csv").write_text("\n".join(lines) + "\n")
    jobs.load_new_files(with_gold=False)
    assert "orders_replaced" in read["silver_merge"]
    silver = jobs.wh.read(P.SILVER_ORDERS).orderBy("order_id")
    assert [tuple(r) for r in silver.select("order_id", "distance_km").collect()] == [(1, 2.0), (2, 5.0), (3, 6.0)]


def test_a_newer_review_export_is_compared_in_one_shuffle(spark):
    """Reviews made up for the test: 1 as before, 2 relabelled, 3 only in the older export, 4 new; one without an id."""
    older = spark.createDataFrame([(1, 10, "a", 1), (2, 20, "B ", None), (3, 30, None, 0), (None, 50, "e", 1)],
                                  "review_id long, order_id long, review_text string, liked int")
    newer = spark.createDataFrame([(1, 10, "a", "yes"), (2, 21, "B ", "no"), (2, 20, "B ", "yes"), (4, 40, "d", "maybe"),
                                   (None, 50, "e", "yes")],
                                  "review_id long, order_id long, review_text string, liked string")
    next_reviews = S.renewed_reviews(S.with_clean_text(older), newer)
    assert next_reviews._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in next_reviews.collect()} == {
        (1, 10, "a", 1, 10, False), (2, 21, "B ", 0, 20, True), (3, 30, None, 0, 30, False), (4, 40, "d", None, None, True),
        (None, 50, "e", 1, 50, False)}


def test_tables_are_packed_tightly(first_load):
    jobs, _ = first_load
    for table in (P.BRONZE_ORDERS, P.SILVER_ORDERS, P.LEDGER):
        files = jobs.wh.read(table).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files), table
