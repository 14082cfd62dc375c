"""Tables are written without computing their rows twice, and intermediate results in tasks of bounded size."""

from pyspark.sql import functions as F

from tiffin.plans.revisions import stale_outlier_flags
from tiffin.sources import tables as TB, warehouse as W


def test_replaced_partitions_are_computed_once(spark):
    wh = W.Warehouse.fresh(spark, "once")
    wh.overwrite("t", spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 4)], "id long, part long"), "part")
    computed = spark.sparkContext.accumulator(0)

    def part(value):
        computed.add(1)
        return None if value == 7 else value % 2

    rows = spark.range(5, 8, 1, 1).select("id", F.udf(part, "long")("id").alias("part"))
    wh.replace_partitions("t", rows, "part", [0, 1, 2, None])
    assert computed.value == 3
    assert sorted(wh.read("t").collect(), key=lambda r: r["id"]) == [(4, 4), (5, 1), (6, 0), (7, None)]


def test_tasks_read_little_for_an_intermediate_result(spark, monkeypatch):
    wh = W.Warehouse.fresh(spark, "reads")
    wh.overwrite("t", spark.range(0, 4000, 1, 100))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(W, "READ_BYTES", 1000)
    staged = wh.stage("copy", wh.read("t"))
    assert len(staged.inputFiles()) == 100 and staged.count() == 4000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_current_orders_are_an_intermediate_result(spark, sf001):
    wh, staged = W.Warehouse.fresh(spark, "flags"), []

    def stage(name, df):
        staged.append(name)
        return wh.stage(name, df)

    flags = stale_outlier_flags(TB.landed_order_rows(spark, sf001), TB.read_table(spark, sf001, TB.LANDING), stage)
    assert staged == ["ranked_rows", "current_orders"]
    assert "Aggregate" not in flags._jdf.queryExecution().optimizedPlan().toString()
