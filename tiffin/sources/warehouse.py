"""A folder of named Parquet tables: the bronze, silver and gold layers.

Tables are written whole (overwrite), appended, or replaced through a staging
copy, because Spark cannot overwrite a Parquet table it is still reading. The
folder must be on shared storage; jobs take its path as an argument.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.session import new_run_folder


def _is_data(name: str) -> bool:
    """A data file or partition folder (Spark hides other names starting with '_' or '.')."""
    return "=" in name or not name.startswith(("_", "."))


#: Partitions that one task writes side by side; a task with more sorts its rows by partition first.
OPEN_PARTITIONS = 100

#: Bytes of stored tables that one task reads for an intermediate result. Parquet packs order rows
#: so tightly that the default of 128 MB is more of them than a task can sort in memory.
READ_BYTES = 16 << 20

#: Tables are written several times on their way through the layers; this packs them tighter than Spark's default.
COMPRESSION = "zstd"


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Tables partitioned by a column are written here without a sort, which takes memory or disk for all rows."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)


def small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Tasks read few enough rows here to sort them in memory, however large the table is."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES)


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict = {}
        self._staged: list = []

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own folder under the checkpoint root."""
        return cls(spark, new_run_folder(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True once a write of the table has committed data files or partitions."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return False
        return any(_is_data(s.getPath().getName()) for s in fs.listStatus(hpath))

    def read(self, name: str) -> DataFrame:
        """The table, with the column order and types it was written with in this session."""
        schema = self._schemas.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def overwrite(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace a table whole (optionally partitioned by a column) and return it as stored."""
        writer = (df.write.mode("overwrite").option("compression", COMPRESSION)
                  .option("partitionOverwriteMode", "static"))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with unsorted_partitions(self.spark):
            writer.parquet(self.path(name))
        self._schemas[name] = df.schema
        return self.read(name)

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: str, touched: list) -> None:
        """Replace exactly the ``touched`` partitions of a table with ``rows``.

        ``rows`` must not read the table itself (stage it first); they are computed once. Partitions in
        ``touched`` that receive no rows are overwritten empty, so a row that
        moved to another partition does not linger in its old one.
        """
        written, part = Observation(), F.col(partition_by)
        watched = rows.observe(written, F.collect_set(part).alias("values"), F.count_if(part.isNull()).alias("nulls"))
        with unsorted_partitions(self.spark):
            (watched.write.mode("overwrite").option("compression", COMPRESSION)
             .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(self.path(name)))
        self._schemas.setdefault(name, rows.schema)
        present = {*written.get["values"], *([None] if written.get["nulls"] else [])}
        empty = self.spark.createDataFrame([], rows.drop(partition_by).schema)
        for value in touched:
            if value not in present:
                folder = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
                empty.write.mode("overwrite").parquet(f"{self.path(name)}/{partition_by}={folder}")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, creating the table on first use."""
        df.write.mode("append").option("compression", COMPRESSION).parquet(self.path(name))
        return self.read(name)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and continue from the stored copy.

        This cuts the lineage, so later steps and statistics do not recompute
        the shuffles behind it, and an executor loss never replays them.
        """
        return self.spark.read.parquet(self.stage_at(name, df))

    def stage_at(self, name: str, df: DataFrame) -> str:
        """Write an intermediate result once and return its path."""
        path = f"{self.root}/_stage/{name}-{uuid.uuid4().hex[:10]}"
        with small_reads(self.spark):
            df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        self._staged.append(path)
        return path

    def drop_staged(self) -> None:
        """Delete the staging copies this warehouse object wrote.

        Call only once nothing still reads them, i.e. after the tables built
        from them have been written.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._staged:
            hpath = jvm.org.apache.hadoop.fs.Path(self._staged.pop())
            hpath.getFileSystem(conf).delete(hpath, True)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with a result that may read the same table.

        The result is written to a staging copy first, and the table is then
        overwritten from the copy, never while it is being read.
        """
        staged = self.stage(f"{name}-next", df)
        return self.overwrite(name, staged)

    def register(self, database: str, names: list[str]) -> list[str]:
        """Expose tables in the session catalog as ``database.name`` for SQL users.

        Creates the database when absent and each table (external, over its
        Parquet folder) when absent; returns the qualified names.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = []
        for name in names:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
                           f"LOCATION '{self.path(name)}'")
            self.spark.catalog.refreshTable(f"`{database}`.`{name}`")
            qualified.append(f"{database}.{name}")
        return qualified
