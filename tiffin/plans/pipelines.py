"""The load jobs: full load, one scheduled incremental run, gold refresh, reprocessing and replay.

Tables live in a :class:`~tiffin.sources.warehouse.Warehouse`:

* ``bronze_orders`` is partitioned by ``_batch_id``. The full load writes
  batch 0, each incremental run one new batch, and a run overwrites only its
  own partition, so a retry never appends its rows twice.
* An upsert into ``silver_orders`` is staged and logged in ``silver_changes``
  before the table is touched. A run that stops half-way leaves the log entry;
  the next run applies the staged rows again and refreshes gold for their days.
* An order file with a wrong header is listed in ``rejected_files`` and kept out of
  the load. The ledger doesn't hold it, so the next run looks at it again.
* ``processed_files`` (the ledger) is written last in every run, so a run that
  fails earlier is simply redone by the next one.

Order rows come from an *order source*: either CSV files in a landing folder
or a table of already landed rows tagged with their file, both giving the
declared order columns plus ``landing_file``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.columns import is_csv_path, parse_local_timestamp
from tiffin.operators.cleaning import fences_from_quartiles, flag_outside, null_fractions
from tiffin.operators.dedup import latest_per_key
from tiffin.operators.quantiles import measure_values, quantiles_from_counts, running_quantiles, value_counts
from tiffin.operators.upsert import upsert
from tiffin.plans import bronze as B
from tiffin.plans import gold as G
from tiffin.plans import silver as S
from tiffin.plans.incremental import new_landing_files, next_batch_id, with_batch_ids
from tiffin.plans.load_profile import SUMMARY_SCHEMA, WINDOW_DAYS, arrival_days, arrival_summaries, rolling_load_profile
from tiffin.schemas import (FLAGGED_MEASURES, LEDGER_SCHEMA, MEASURES, ORDER_COLUMNS, ORDER_FILE_SCHEMA,
                            SILVER_ORDER_COLUMNS)
from tiffin.sources import landing as L
from tiffin.sources.warehouse import COMPRESSION, Warehouse, unsorted_partitions

#: Table names in the warehouse.
BRONZE_ORDERS = "bronze_orders"
BRONZE_REVIEWS = "bronze_reviews"
BRONZE_RESTAURANTS = "bronze_restaurants"
SILVER_ORDERS = "silver_orders"
SILVER_REVIEWS = "silver_reviews"
SILVER_RESTAURANTS = "silver_restaurants"
DIM_RESTAURANT = "gold_dim_restaurant"
DIM_DATE = "gold_dim_date"
FACT = "gold_fact_orders"
SUMMARY = "gold_daily_summary"
LEDGER = "processed_files"
NULL_RATES = "profile_null_rates"
FENCES = "profile_fences"
VALUE_COUNTS = "profile_value_counts"
ARRIVALS = "profile_arrivals"
CHANGES = "silver_changes"
BRONZE_REWRITE = "bronze_rewrite"
REJECTED = "rejected_files"
REVIEWS_REWRITE = "reviews_rewrite"

#: One row for each state that a silver change reaches: staged, silver, gold.
CHANGE_SCHEMA = "change string, state string, days array<date>"

#: The staged rows and batch ids of a bronze rewrite that has not finished; no row otherwise.
REWRITE_SCHEMA = "rows string, batches array<long>"

#: The staged rows of a change to silver reviews that gold does not show yet, and its days; no row otherwise.
REVIEWS_SCHEMA = "rows string, days array<date>"

#: Order files that were set aside, with the declared columns they lack and the others they have.
REJECTED_SCHEMA = "file_path string, missing_columns array<string>, unexpected_columns array<string>, rejected_at timestamp"

#: Silver orders are partitioned by order day and the fact by date key, so an
#: incremental run rewrites only the days it touches.
SILVER_PARTITION = "order_date"
FACT_PARTITION = "date_key"

LAYER_TABLES = [BRONZE_ORDERS, BRONZE_REVIEWS, BRONZE_RESTAURANTS, SILVER_ORDERS, SILVER_REVIEWS,
                SILVER_RESTAURANTS, DIM_RESTAURANT, DIM_DATE, FACT, SUMMARY]


def _in_values(column: str, values: list):
    """Membership in a list of values where None matches NULL (a partition filter, never NULL itself)."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isNotNull() & F.col(column).isin(*present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


class TableOrderSource:
    """Order rows already landed as a table with a ``landing_file`` column."""

    def __init__(self, landed: DataFrame):
        self.landed = landed

    def all_rows(self, listing: DataFrame) -> DataFrame:
        """Rows of every listed '.csv' file."""
        return self.rows(L.csv_files(listing))

    def rows(self, files: DataFrame) -> DataFrame:
        wanted = files.select(F.col("file_path").alias("landing_file"))
        return self.landed.join(wanted, "landing_file", "left_semi").select(*ORDER_COLUMNS, "landing_file")

    def wrong_headers(self, files: DataFrame | None) -> None:
        """Landed rows have no headers any more."""


class CsvOrderSource:
    """Order rows read from the CSV files of a landing folder under a storage root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def all_rows(self, listing: DataFrame) -> DataFrame:
        """Every '.csv' file of the landing folder (the listing is the folder itself);
        Spark lists the folder, so no file list passes through the driver."""
        return L.read_order_folder(self.spark, self.root, ORDERS_FOLDER)

    def rows(self, files: DataFrame) -> DataFrame:
        return L.read_order_files(self.spark, self.root, self._paths(files))

    def wrong_headers(self, files: DataFrame | None) -> DataFrame:
        """Those of the files, by default of the whole folder, whose header is wrong, and how."""
        return L.wrong_headers(self.spark, self.root, [ORDERS_FOLDER] if files is None else self._paths(files))

    def _paths(self, files: DataFrame) -> list[str]:
        # The new files of one run are few; the rows themselves never reach the driver.
        return sorted(r["file_path"] for r in files.select("file_path").collect())


def _observed_write(write: Callable[[DataFrame], DataFrame], name: str, df: DataFrame,
                    counts: dict) -> DataFrame:
    """Write through ``write`` while counting rows, without re-reading the table."""
    obs = Observation(name)
    out = write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    counts[name] = obs.get["rows"]
    return out


class DeliveryLoads:
    """Bronze, silver and gold tables of one deployment, kept in ``warehouse``."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, orders,
                 listing: Callable[[], DataFrame], reviews: Callable[[], DataFrame],
                 restaurants: Callable[[], DataFrame],
                 review_path: str = B.REVIEW_EXPORT_PATH, restaurant_path: str = B.RESTAURANT_EXPORT_PATH):
        self.spark = spark
        self.wh = warehouse
        self.orders = orders
        self.listing = listing
        self.reviews = reviews
        self.restaurants = restaurants
        self.review_path = review_path
        self.restaurant_path = restaurant_path
        self.row_counts: dict = {}
        self.last_touched_days: list = []

    def _stored_listing(self) -> DataFrame:
        """The listing as a small table, to join order rows with.

        Spark takes a listed folder to be as large as its files, and would shuffle all orders by file to join it.
        """
        return self.wh.stage("listing", self.listing())

    # ---- writes --------------------------------------------------------------

    def write_bronze_batch(self, bronze: DataFrame, batch_id: int, whole: bool = False) -> None:
        """Write one bronze batch; ``whole`` replaces the table, otherwise only that batch's partition."""
        rows = bronze.withColumn("_batch_id", F.lit(batch_id).cast("long"))
        obs = Observation(f"bronze-{batch_id}")
        mode = "static" if whole else "dynamic"
        with unsorted_partitions(self.spark):
            (rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
             .option("compression", COMPRESSION).option("partitionOverwriteMode", mode).partitionBy("_batch_id")
             .parquet(self.wh.path(BRONZE_ORDERS)))
        self.row_counts[BRONZE_ORDERS] = obs.get["rows"]
        self.write_summaries(self.bronze_orders().where(F.col("_batch_id") == batch_id), [batch_id], whole)

    def write_summaries(self, rows: DataFrame, batches: list, whole: bool = False) -> None:
        """Keep small summaries beside the bronze ``batches`` that hold ``rows``.

        These are exact value counts of the fenced measures and sketches for each day of
        arrival. Later fences and load profiles merge them instead of rescanning all of bronze.
        """
        for table, summary in ((VALUE_COUNTS, value_counts(rows, list(FLAGGED_MEASURES), "_batch_id")),
                               (ARRIVALS, arrival_summaries(rows, self._stored_listing(), "_batch_id"))):
            if whole:
                self.wh.overwrite(table, summary, "_batch_id")
            else:
                self.wh.replace_partitions(table, summary, "_batch_id", batches)

    def load_profile(self, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
        """Quartiles and distinct restaurants of the rows that arrived in the days up to each day with arrivals."""
        summaries = self.wh.read_or_empty(ARRIVALS, T._parse_datatype_string(SUMMARY_SCHEMA))
        loaded = arrival_days(self.listing()).join(self.ledger().select("file_path"), "file_path", "left_semi")
        days = loaded.where(is_csv_path("file_path")).select("arrived_on").union(summaries.select("arrived_on"))
        return rolling_load_profile(summaries, days, windows)

    def bronze_fences(self) -> dict:
        """Exact IQR fences over all of bronze, from the stored per-batch value counts."""
        measures = list(FLAGGED_MEASURES)
        if not self.wh.exists(VALUE_COUNTS):
            return S.order_fences(self.bronze_orders())
        quartiles = quantiles_from_counts(self.wh.read(VALUE_COUNTS), measures, [0.25, 0.75])
        fences = fences_from_quartiles(quartiles, measures)
        return {c: (v[2], v[3]) for c, v in fences.items()}

    def bronze_orders(self) -> DataFrame:
        return self.wh.read(BRONZE_ORDERS).select(*B.BRONZE_ORDER_COLUMNS, "_batch_id")

    def _write_ledger(self, files: DataFrame, batch_id: int, reset: bool = False) -> DataFrame:
        rows = files.select("file_path", F.current_timestamp().alias("processed_at"),
                            F.lit(batch_id).cast("long").alias("batch_id"))
        if reset:
            return self.wh.overwrite(LEDGER, rows)
        return self.wh.append(LEDGER, rows)

    def ledger(self) -> DataFrame:
        return with_batch_ids(self.wh.read_or_empty(LEDGER, LEDGER_SCHEMA))

    # ---- gold ------------------------------------------------------------------

    def refresh_gold(self, with_dimensions: bool = False, days: list | None = None,
                     labelled: DataFrame | None = None) -> DataFrame:
        """Rebuild the fact, the date dimension and the summary from stored silver.

        With ``days`` (order dates, None for orders without a date) only those
        days' fact partitions and summary rows are recomputed, and those of silver
        changes that gold does not show yet; otherwise the whole fact. The summary aggregates the stored fact, so the joins run
        once. The date dimension is rebuilt from silver's distinct dates. ``labelled`` gives all
        silver orders with their review labels where these are stored already.
        Returns the refreshed date dimension.
        """
        silver = self.wh.read(SILVER_ORDERS)
        restaurants = self.wh.read(SILVER_RESTAURANTS)
        reviews = self.wh.read(SILVER_REVIEWS)
        counts = self.row_counts
        if with_dimensions:
            _observed_write(lambda d: self.wh.overwrite(DIM_RESTAURANT, d), DIM_RESTAURANT,
                            G.dim_restaurant(restaurants), counts)
        dates = _observed_write(lambda d: self.wh.overwrite(DIM_DATE, d), DIM_DATE, G.dim_date(silver), counts)
        waiting = self._changes_without("gold")
        if days is None or not (self.wh.exists(FACT) and self.wh.exists(SUMMARY)):
            rows = (G.fact_orders(silver, restaurants, reviews) if labelled is None
                    else G.labelled_fact(labelled, restaurants))
            fact = _observed_write(lambda d: self.wh.overwrite(FACT, d, FACT_PARTITION), FACT, rows, counts)
            _observed_write(lambda d: self.wh.overwrite(SUMMARY, d, FACT_PARTITION), SUMMARY,
                            G.daily_summary(fact), counts)
        else:
            days = list({*days, *(day for change in waiting for day in change["days"])})
            keys = [None if d is None else int(d.strftime("%Y%m%d")) for d in days]
            fact_days = G.fact_orders(silver.where(_in_values(SILVER_PARTITION, days)), restaurants, reviews)
            self.wh.replace_partitions(FACT, fact_days, FACT_PARTITION, keys)
            fresh = G.daily_summary(self.wh.read(FACT).where(_in_values(FACT_PARTITION, keys)))
            self.wh.replace_partitions(SUMMARY, fresh, FACT_PARTITION, keys)
        self._log_changes(waiting, "gold")
        return dates

    def daily_summary(self) -> DataFrame:
        return self.wh.read(SUMMARY).select(*G.DAILY_SUMMARY_COLUMNS).orderBy("date_key")

    # ---- changes to silver ---------------------------------------------------------

    def _changes_without(self, state: str) -> list:
        """Logged silver changes that have not reached ``state``."""
        log = self.wh.read_or_empty(CHANGES, T._parse_datatype_string(CHANGE_SCHEMA))
        reached = log.where(F.col("state") == state).select("change")
        return log.where("state = 'staged'").join(reached, "change", "left_anti").collect()

    def _log_changes(self, changes: list, state: str) -> None:
        if changes:
            self.wh.append(CHANGES, self.spark.createDataFrame(
                [(c["change"], state, c["days"]) for c in changes], CHANGE_SCHEMA))

    def _apply_changes(self) -> None:
        """Write staged changes into silver; also those that an earlier run left unfinished."""
        for change in self._changes_without("silver"):
            rows = self.spark.read.parquet(change["change"])
            if not set(SILVER_ORDER_COLUMNS) <= set(rows.columns):
                rows = S.normalize_orders(rows)
            self.wh.replace_partitions(SILVER_ORDERS, rows, SILVER_PARTITION, change["days"])
            self._log_changes([change], "silver")

    def _change_silver(self, path: str, days: list) -> None:
        """Replace the silver partitions ``days`` by the rows staged at ``path``, logged before the table is touched.

        Rows staged without normalized measures get them on the way, scaled by all of them.
        """
        self._log_changes([{"change": path, "days": days}], "staged")
        self._apply_changes()

    def _rewrite_bronze(self, rows: DataFrame, batches: list) -> None:
        """Replace whole bronze batches by ``rows``; what a failure leaves open is finished by the next run."""
        path = self.wh.stage_at("bronze_rows", rows)
        self.wh.overwrite(BRONZE_REWRITE, self.spark.createDataFrame([(path, batches)], REWRITE_SCHEMA))
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        nothing = self.spark.createDataFrame([], REWRITE_SCHEMA)
        for rewrite in self.wh.read_or_empty(BRONZE_REWRITE, nothing.schema).collect():
            rows = self.spark.read.parquet(rewrite["rows"])
            self.wh.replace_partitions(BRONZE_ORDERS, rows, "_batch_id", rewrite["batches"])
            self.write_summaries(rows, rewrite["batches"])
            self.wh.overwrite(BRONZE_REWRITE, nothing)

    def _complete_ledger(self) -> None:
        """Record the files of the latest bronze batch that a failed write to the ledger left out.

        Files are recorded last, so a batch with some file in the ledger is in all tables.
        """
        if not (self.wh.exists(BRONZE_ORDERS) and self.wh.exists(LEDGER)):
            return
        ledger = self.ledger()
        latest = next_batch_id(ledger) - 1
        if not latest:
            return  # the first load replaces the ledger whole
        loaded = (self.wh.read(BRONZE_ORDERS).where(F.col("_batch_id") == latest)
                  .select(F.col("_source_file").alias("file_path")).distinct())
        missing = self.wh.stage("unrecorded", loaded.join(ledger.select("file_path"), "file_path", "left_anti"))
        if not missing.isEmpty():
            self._write_ledger(missing, latest)

    def recover(self, with_gold: bool = True) -> None:
        """Finish whatever a failed run left half-way in bronze, silver, gold or the ledger."""
        self._finish_rewrite()
        self._apply_changes()
        self._finish_reviews()
        if with_gold and self._changes_without("gold"):
            self.refresh_gold(days=[])
        self._complete_ledger()

    # ---- full load ---------------------------------------------------------------

    def full_load(self, files: DataFrame | None = None) -> DataFrame:
        """Rebuild every table from the listed '.csv' files and both exports; reset the ledger.

        Returns the daily summary. Running it twice leaves the same tables.
        """
        counts = self.row_counts
        listing = self.listing()
        if files is None:
            every = L.csv_files(listing).select("file_path")
            files = self._set_aside(every, whole=True)
            rows = self.orders.all_rows(listing) if files is every else self.orders.rows(files)
        else:
            files = self._set_aside(files)
            rows = self.orders.rows(files)
        self.write_bronze_batch(B.bronze_orders(rows), 0, whole=True)
        _observed_write(lambda d: self.wh.overwrite(BRONZE_REVIEWS, d), BRONZE_REVIEWS,
                        B.bronze_reviews(self.reviews(), self.review_path), counts)
        _observed_write(lambda d: self.wh.overwrite(BRONZE_RESTAURANTS, d), BRONZE_RESTAURANTS,
                        B.bronze_restaurants(self.restaurants(), self.restaurant_path), counts)
        bronze = self.bronze_orders()
        self.wh.overwrite(NULL_RATES, null_fractions(bronze, ORDER_COLUMNS))
        fences = self.bronze_fences()
        self._save_fences(fences)
        # The tables are rebuilt whole, so nothing that an earlier run left unfinished applies any more.
        for unfinished, schema in ((CHANGES, CHANGE_SCHEMA), (BRONZE_REWRITE, REWRITE_SCHEMA), (REVIEWS_REWRITE, REVIEWS_SCHEMA)):
            if unfinished == CHANGES or self.wh.exists(unfinished):
                self.wh.overwrite(unfinished, self.spark.createDataFrame([], schema))
        _observed_write(lambda d: self.wh.overwrite(SILVER_RESTAURANTS, d), SILVER_RESTAURANTS,
                        S.silver_restaurants(self.wh.read(BRONZE_RESTAURANTS)), counts)
        _observed_write(lambda d: self.wh.overwrite(SILVER_REVIEWS, d), SILVER_REVIEWS,
                        S.silver_reviews(self.wh.read(BRONZE_REVIEWS)), counts)
        # Reviews are joined while orders lie by order_id after the dedup, so the fact needs no other shuffle of them.
        core = S.silver_orders_core(bronze, self._stored_listing(), fences)
        labelled = self.wh.stage("silver_orders_clean", G.label_orders(core, self.wh.read(SILVER_REVIEWS)))
        orders = labelled.where("_review_no IS NULL OR _review_no = 1")
        _observed_write(lambda d: self.wh.overwrite(SILVER_ORDERS, d, SILVER_PARTITION), SILVER_ORDERS,
                        S.normalize_orders(orders), counts)
        self.refresh_gold(with_dimensions=True, labelled=labelled)
        self._write_ledger(files, 0, reset=True)
        self.wh.drop_staged()
        return self.daily_summary()

    def _save_fences(self, fences: dict) -> None:
        rows = [(c, lo, hi) for c, (lo, hi) in fences.items()]
        self.wh.overwrite(FENCES, self.spark.createDataFrame(rows, "measure string, lo double, hi double"))

    def saved_fences(self) -> dict:
        return {r["measure"]: (r["lo"], r["hi"]) for r in self.wh.read(FENCES).collect()}

    # ---- incremental -------------------------------------------------------------

    def _set_aside(self, files: DataFrame, whole: bool = False) -> DataFrame:
        """List the files with a wrong header as rejected, and return the others.

        A file leaves the list when it is looked at again with the right header, or is gone.
        ``whole`` tells that these are all files of the landing folder.
        """
        if files.isEmpty():
            return files
        wrong = self.orders.wrong_headers(None if whole else files)
        if wrong is None:
            return files
        wrong = self.wh.stage("wrong_headers", wrong)
        listed = self.rejected_files()
        if wrong.isEmpty() and listed.isEmpty():
            return files
        others = (listed.join(files.select("file_path"), "file_path", "left_anti")
                  .join(self.listing().select("file_path"), "file_path", "left_semi"))
        self.wh.replace(REJECTED, others.unionByName(wrong.withColumn("rejected_at", F.current_timestamp())))
        return self.wh.stage("well_formed", files.join(wrong, "file_path", "left_anti"))

    def rejected_files(self) -> DataFrame:
        return self.wh.read_or_empty(REJECTED, T._parse_datatype_string(REJECTED_SCHEMA))

    def file_outcomes(self) -> DataFrame:
        """What became of each order file: loaded or rejected and why, its bronze rows and its current orders."""
        def per_file(table: str, name: str) -> DataFrame:
            return self.wh.read(table).groupBy(F.col("_source_file").alias("file_path")).agg(F.count(F.lit(1)).alias(name))

        files = self.ledger().select("file_path").distinct().join(
            self.rejected_files().withColumn("status", F.lit("rejected")), "file_path", "full")
        nothing = F.array().cast("array<string>")
        return (files.join(per_file(BRONZE_ORDERS, "bronze_rows"), "file_path", "left")
                .join(per_file(SILVER_ORDERS, "current_orders"), "file_path", "left")
                .select("file_path", F.coalesce("status", F.lit("loaded")).alias("status"),
                        *[F.coalesce(c, nothing).alias(c) for c in ("missing_columns", "unexpected_columns")],
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bronze_rows", "current_orders")]))

    def incremental_bronze(self, arrived: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int | None]:
        """Append the rows of unseen '.csv' files as a new bronze batch.

        With ``arrived`` (file_path) only these are taken, and files set aside before that
        have the right header now. Returns (appended rows, new files, batch id); nothing is
        written when no file is new. The ledger is not written here; see :meth:`record_files`.
        """
        listing = self.listing()
        ledger = self.ledger()
        new_files = new_landing_files(listing, ledger).select("file_path", "modified_at")
        if arrived is not None:
            due = arrived.select("file_path").union(self.rejected_files().select("file_path"))
            new_files = new_files.join(due, "file_path", "left_semi")
        # Stored, as the ledger that it is read from changes before the run ends.
        new_files = self._set_aside(self.wh.stage("new_files", new_files))
        if new_files.isEmpty():
            unread = self.spark.createDataFrame([], T.StructType(
                [*ORDER_FILE_SCHEMA.fields, T.StructField("landing_file", T.StringType())]))
            nothing = B.bronze_orders(unread).withColumn("_batch_id", F.lit(None).cast("long"))
            return nothing.select(*B.BRONZE_ORDER_COLUMNS, "_batch_id"), new_files, None
        batch_id = next_batch_id(ledger)
        self.write_bronze_batch(B.bronze_orders(self.orders.rows(new_files)), batch_id)
        appended = self.bronze_orders().where(F.col("_batch_id") == batch_id)
        return appended, new_files, batch_id

    def record_files(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Append the run's paths to the ledger (the run's last write) and return the ledger."""
        self._write_ledger(files, batch_id)
        return self.ledger()

    def incremental_silver(self, batch: DataFrame) -> DataFrame:
        """Clean a bronze batch and upsert it into silver by order_id (null-safe).

        Fences come from all bronze (batch included); the _norm columns are
        scaled by the deduplicated batch alone. Only the order-date partitions
        the batch touches are rewritten: the days of its rows and the earlier
        days of the orders it replaces. An empty batch changes nothing. Without a
        silver table all of bronze is cleaned, so that no earlier batch is missing.
        Returns silver; the touched days are kept in ``last_touched_days``.
        """
        self.last_touched_days = []
        if batch.isEmpty():
            return self.wh.read(SILVER_ORDERS)
        self._apply_changes()
        fences = self.bronze_fences()
        known = self.wh.exists(SILVER_ORDERS)
        source = batch if known else self.bronze_orders().drop("_batch_id")
        path = self.wh.stage_at("silver_batch", S.silver_orders_core(source, self._stored_listing(), fences))
        cleaned = self.spark.read.parquet(path)
        days = cleaned.select(SILVER_PARTITION)
        if known:
            target = self.wh.read(SILVER_ORDERS)
            keys = cleaned.select(F.col("order_id").alias("_key"))
            # Most orders of a batch are new, so the few that it replaces are found first, by their ids alone.
            replaced = self.wh.stage("orders_replaced", target.select("order_id", SILVER_PARTITION).join(
                keys, F.col("order_id").eqNullSafe(F.col("_key")), "left_semi"))
            days = replaced.select(SILVER_PARTITION).union(days)
        touched = [r[0] for r in days.distinct().collect()]
        if known:
            old = target.where(_in_values(SILVER_PARTITION, touched))
            path = self.wh.stage_at("silver_merge", upsert(old, S.normalize_orders(cleaned), "order_id", replaced))
        self._change_silver(path, touched)
        self.last_touched_days = touched
        return self.wh.read(SILVER_ORDERS)

    def load_exports(self) -> None:
        """Bronze and silver restaurants and reviews from the two exports (overwritten)."""
        counts = self.row_counts
        _observed_write(lambda d: self.wh.overwrite(BRONZE_REVIEWS, d), BRONZE_REVIEWS,
                        B.bronze_reviews(self.reviews(), self.review_path), counts)
        _observed_write(lambda d: self.wh.overwrite(BRONZE_RESTAURANTS, d), BRONZE_RESTAURANTS,
                        B.bronze_restaurants(self.restaurants(), self.restaurant_path), counts)
        _observed_write(lambda d: self.wh.overwrite(SILVER_RESTAURANTS, d), SILVER_RESTAURANTS,
                        S.silver_restaurants(self.wh.read(BRONZE_RESTAURANTS)), counts)
        _observed_write(lambda d: self.wh.overwrite(SILVER_REVIEWS, d), SILVER_REVIEWS,
                        S.silver_reviews(self.wh.read(BRONZE_REVIEWS)), counts)

    def incremental_run(self) -> DataFrame:
        """One scheduled run: bronze append, silver upsert, gold refresh, then the ledger.

        With no new file nothing is written and the summary is unchanged. A run that
        failed before is finished first: files it had not recorded are loaded again, in its place.
        """
        self.recover()
        self.load_new_files()
        return self.daily_summary()

    def load_new_files(self, arrived: DataFrame | None = None, with_gold: bool = True) -> None:
        """Take unrecorded files, or those of them that ``arrived`` (file_path), through all layers.

        Scheduled runs and the file stream both load this way, so they can take turns on the
        same tables: a file that either has recorded is not loaded again.
        """
        batch, new_files, batch_id = self.incremental_bronze(arrived)
        if batch_id is not None:
            if not batch.isEmpty():  # header-only files leave silver and gold as they were
                self.incremental_silver(batch.drop("_batch_id"))
                if with_gold:
                    self.refresh_gold(days=self.last_touched_days)
            self.record_files(new_files, batch_id)
        self.wh.drop_staged()

    def reprocess_silver(self, fences: dict) -> DataFrame:
        """Clean all of bronze again with the given fences and upsert it into silver.

        Normalization uses all deduplicated rows. Gold is refreshed afterwards.
        """
        self.recover()
        bronze = self.bronze_orders()
        core = self.wh.stage("silver_reprocess", S.silver_orders_core(bronze, self._stored_listing(), fences))
        cleaned = S.normalize_orders(core)
        self._replace_silver(self.wh.stage_at("silver_next", upsert(self.wh.read(SILVER_ORDERS), cleaned, "order_id")))
        return self.wh.read(SILVER_ORDERS)

    def _replace_silver(self, path: str) -> None:
        """Replace all of silver by the rows staged at ``path`` and refresh gold."""
        days = self.wh.read(SILVER_ORDERS).select(SILVER_PARTITION).union(
            self.spark.read.parquet(path).select(SILVER_PARTITION))
        self._change_silver(path, [r[0] for r in days.distinct().collect()])
        self.refresh_gold()

    # ---- a newer review export -----------------------------------------------------

    def refresh_reviews(self) -> DataFrame:
        """Take the review export as it is now into silver reviews and gold; return the daily summary.

        A review replaces the silver one of the same id; none is deleted. Gold is refreshed for
        the days of orders whose reviews changed. The same export again changes neither.
        """
        self.recover()
        bronze = self.wh.overwrite(BRONZE_REVIEWS, B.bronze_reviews(self.reviews(), self.review_path))
        path = self.wh.stage_at("reviews_next", S.renewed_reviews(self.wh.read(SILVER_REVIEWS), bronze))
        changed = self.spark.read.parquet(path).where("_changed")
        if not changed.isEmpty():
            orders = changed.select("order_id").union(changed.select("_old_order_id")).distinct()
            days = self.wh.read(SILVER_ORDERS).join(orders, "order_id", "left_semi").select(SILVER_PARTITION).distinct()
            self.wh.overwrite(REVIEWS_REWRITE, self.spark.createDataFrame([(path, [r[0] for r in days.collect()])],
                                                                          REVIEWS_SCHEMA))
            self._finish_reviews()
        self.wh.drop_staged()
        return self.daily_summary()

    def _finish_reviews(self) -> None:
        """Write a staged change to silver reviews and show it in gold; also one that a failed run left."""
        nothing = self.spark.createDataFrame([], REVIEWS_SCHEMA)
        for change in self.wh.read_or_empty(REVIEWS_REWRITE, nothing.schema).collect():
            self.wh.overwrite(SILVER_REVIEWS, S.with_clean_text(self.spark.read.parquet(change["rows"])))
            self.refresh_gold(days=change["days"])
            self.wh.overwrite(REVIEWS_REWRITE, nothing)

    # ---- files taken back or edited ------------------------------------------------

    def withdraw_files(self, files: DataFrame) -> DataFrame:
        """Take loaded files (file_path) back, as if they had never landed, and return silver orders.

        The ledger keeps them, so later runs don't load them again. Files that were never
        loaded change nothing.
        """
        return self._replace_files(files, None)

    def reload_edited_files(self) -> DataFrame:
        """Load recorded files again that were modified since, and return silver orders.

        The tables end up as if only the edited versions had ever landed. Without such a
        file nothing is written.
        """
        self.recover()
        recorded = self.ledger().groupBy("file_path").agg(F.max("processed_at").alias("processed_at"))
        edited = self.wh.stage("edited_files", L.csv_files(self.listing()).join(recorded, "file_path")
                               .where("modified_at > processed_at").select("file_path"))
        edited = self._set_aside(edited)
        if edited.isEmpty():
            return self.wh.read(SILVER_ORDERS)
        silver = self._replace_files(edited, B.bronze_orders(self.orders.rows(edited)))
        self._write_ledger(edited, next_batch_id(self.ledger()) - 1)
        return silver

    def _replace_files(self, files: DataFrame, rows: DataFrame | None) -> DataFrame:
        """Put ``rows`` in place of what bronze holds of ``files``; clean the orders of either again.

        Only these orders are looked up in bronze: each gets the row of its latest file, or goes if
        no file carries it. All others keep their silver row, with the flags and scales of the
        rows that remain.
        """
        self.recover()
        named = files.select(F.col("file_path").alias("_source_file")).distinct()
        bronze, silver = self.bronze_orders(), self.wh.read(SILVER_ORDERS)
        held = self.wh.stage("files_held", bronze.join(named, "_source_file", "left_semi")
                             .groupBy("_source_file").agg(F.min("_batch_id").alias("_batch_id")))
        batches = [r[0] for r in held.select("_batch_id").distinct().collect()]
        touched = silver.join(named, "_source_file", "left_semi").select("order_id")
        kept = bronze.where(_in_values("_batch_id", batches)).join(named, "_source_file", "left_anti").select(bronze.columns)
        if rows is not None:
            fresh = next_batch_id(self.ledger())  # for files that held no row before
            rows = self.wh.stage("files_now", rows.join(held, "_source_file", "left")
                                 .withColumn("_batch_id", F.coalesce("_batch_id", F.lit(fresh))).select(bronze.columns))
            kept, touched = kept.unionByName(rows), touched.union(rows.select("order_id"))
            batches = sorted({*batches, fresh})
        touched = self.wh.stage("orders_touched", touched.select(F.col("order_id").alias("_key")).distinct())
        if touched.isEmpty() and held.isEmpty():
            return silver
        self._rewrite_bronze(kept, batches)
        same = F.col("order_id").eqNullSafe(F.col("_key"))
        fences = self.bronze_fences()
        again = S.silver_orders_core(self.bronze_orders().join(touched, same, "left_semi"), self._stored_listing(),
                                     fences)
        others = flag_outside(silver.join(touched, same, "left_anti"), fences, FLAGGED_MEASURES)
        self._replace_silver(self.wh.stage_at("silver_next", others.select(again.columns).unionByName(again)))
        return self.wh.read(SILVER_ORDERS)


# ---- replay of per-file runs ----------------------------------------------------

def replay_file_batches(rows: DataFrame, listing: DataFrame, stage) -> DataFrame:
    """Silver orders as left by one incremental run per '.csv' file, in arrival order.

    Equivalent to running the scheduled load once per file from an empty state,
    but computed in a few passes instead of one job chain per file: each file's
    fences are exact quartiles over all rows of it and earlier files, each file
    is deduplicated and normalized on its own, and every order keeps the row of
    the last file that carried it.
    """
    files = listing.where(is_csv_path("file_path")).select("file_path", "modified_at")
    ranks = files.select("file_path", F.row_number().over(
        Window.orderBy("modified_at", "file_path")).alias("_file_rank"))
    tagged = stage("replay_rows", rows.join(
        ranks.withColumnRenamed("file_path", "landing_file"), "landing_file"))
    fences = running_fences(tagged)
    fence_rows = tagged.sparkSession.createDataFrame(
        [(k, *v) for k, v in fences.items()],
        "_file_rank int, _d_lo double, _d_hi double, _t_lo double, _t_hi double")

    value_cols = [c for c in ORDER_COLUMNS if c != "order_id"]
    per_file = latest_per_key(tagged, ["_file_rank", "order_id"], order_by=value_cols,
                              keep=value_cols + ["landing_file"])
    per_file = stage("replay_per_file", per_file)
    ranges = per_file.groupBy("_file_rank").agg(
        *[F.min(c).alias(f"_mn_{c}") for c in MEASURES], *[F.max(c).alias(f"_mx_{c}") for c in MEASURES])
    # One row per file on both small sides; the planner broadcasts them by measured size.
    joined = per_file.join(ranges, "_file_rank").join(fence_rows, "_file_rank", "left")
    norms = {}
    for c in MEASURES:
        mn, mx = F.col(f"_mn_{c}"), F.col(f"_mx_{c}")
        norms[f"{c}_norm"] = F.when(mn.isNull() | (mn == mx), F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - mn) / (mx - mn).cast("double"))
    d, t = F.col("distance_km"), F.col("delivery_time_min")
    cleaned = joined.withColumns({
        "is_distance_outlier": (d < F.col("_d_lo")) | (d > F.col("_d_hi")),
        "is_delivery_time_outlier": (t < F.col("_t_lo")) | (t > F.col("_t_hi")),
        **norms})
    keep = ["landing_file", "order_ts", "is_distance_outlier", "is_delivery_time_outlier"] + list(norms)
    last = latest_per_key(cleaned, "order_id", order_by=["_file_rank"], keep=keep)
    return last.select("order_id", F.col("landing_file").alias("_source_file"),
                       F.to_date(parse_local_timestamp("order_ts")).alias("order_date"),
                       "is_distance_outlier", "is_delivery_time_outlier", *norms)


def running_fences(tagged: DataFrame) -> dict:
    """IQR fences over the rows of files 1..k for every file rank k: ``{k: (d_lo, d_hi, t_lo, t_hi)}``."""
    measures = list(FLAGGED_MEASURES)
    ranks = [r[0] for r in tagged.select("_file_rank").distinct().collect()]
    counts = (measure_values(tagged, measures, "_file_rank").withColumnRenamed("_file_rank", "step")
              .withColumn("count", F.lit(1)))
    quartiles = running_quantiles(counts, ranks, measures, [0.25, 0.75])
    result = {}
    for k in ranks:
        fences = fences_from_quartiles({(c, p): quartiles[k, c, p] for c in measures for p in (0.25, 0.75)}, measures)
        result[k] = tuple(edge for c in measures for edge in fences[c][2:4])
    return result


def replay_jobs(jobs: DeliveryLoads) -> DataFrame:
    """Replay every listed '.csv' file as its own run and store the outcome.

    Bronze ends up holding every file's rows once (file rank as batch id), the
    ledger one entry per file, and silver the replayed rows.
    """
    listing = jobs.listing()
    files = L.csv_files(listing).select("file_path", "modified_at")
    ranked = files.select("file_path", F.row_number().over(
        Window.orderBy("modified_at", "file_path")).cast("long").alias("batch_id"))
    rows = jobs.orders.rows(files)
    silver = replay_file_batches(rows, listing, jobs.wh.stage)
    silver = jobs.wh.overwrite(SILVER_ORDERS, silver, SILVER_PARTITION)
    bronze = (B.bronze_orders(rows).join(ranked.withColumnRenamed("file_path", "_source_file"), "_source_file")
              .withColumnRenamed("batch_id", "_batch_id").select(*B.BRONZE_ORDER_COLUMNS, "_batch_id"))
    jobs.wh.overwrite(BRONZE_ORDERS, bronze, "_batch_id")
    jobs.write_summaries(jobs.bronze_orders(), [], whole=True)
    jobs.wh.overwrite(LEDGER, ranked.select("file_path", F.current_timestamp().alias("processed_at"),
                                            "batch_id"))
    return silver


# ---- the same jobs over a landing zone of files --------------------------------------

ORDERS_FOLDER = "landing/orders"


def landing_loads(spark: SparkSession, root: str, warehouse: Warehouse) -> DeliveryLoads:
    """Load jobs reading the landing zone under ``root``: order CSV files, review CSV, restaurant JSON."""
    return DeliveryLoads(
        spark, warehouse, CsvOrderSource(spark, root),
        listing=lambda: L.list_landing_folder(spark, root, ORDERS_FOLDER),
        reviews=lambda: L.read_review_export(spark, L.full_path(root, B.REVIEW_EXPORT_PATH), warehouse.stage),
        restaurants=lambda: L.read_restaurant_export(spark, L.full_path(root, B.RESTAURANT_EXPORT_PATH)))


def land_bronze_orders(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Bronze orders from every '.csv' file of the landing folder (other names ignored), overwritten."""
    bronze = B.bronze_orders(L.read_order_folder(spark, root, ORDERS_FOLDER))
    return warehouse.overwrite(BRONZE_ORDERS, bronze)


def land_bronze_reviews(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Bronze reviews from the review export, quoted multi-line text kept intact, overwritten."""
    rows = L.read_review_export(spark, L.full_path(root, B.REVIEW_EXPORT_PATH), warehouse.stage)
    return warehouse.overwrite(BRONZE_REVIEWS, B.bronze_reviews(rows, B.REVIEW_EXPORT_PATH))


def land_bronze_restaurants(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Bronze restaurants from the JSON array export, overwritten."""
    rows = L.read_restaurant_export(spark, L.full_path(root, B.RESTAURANT_EXPORT_PATH))
    return warehouse.overwrite(BRONZE_RESTAURANTS, B.bronze_restaurants(rows, B.RESTAURANT_EXPORT_PATH))
