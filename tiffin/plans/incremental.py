"""Incremental loading: find unseen landing files, append them, upsert silver, refresh gold.

A file is known by its path: the ledger records every path a run loaded, and a
later run loads only listed '.csv' paths the ledger lacks (an edited old file is
not reloaded). Every run takes a batch id one above the highest recorded, tags
its bronze rows with it and overwrites only that bronze partition, so a retry
after a failure rewrites its own rows instead of adding them again. The ledger
is written last, after every other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.columns import is_csv_path


def new_landing_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed '.csv' paths that no ledger row holds (exact path text)."""
    recorded = ledger.select("file_path").distinct()
    return listing.where(is_csv_path("file_path")).join(recorded, "file_path", "left_anti")


def with_batch_ids(ledger: DataFrame) -> DataFrame:
    """The ledger with a batch_id column; rows recorded without one count as batch 0."""
    if "batch_id" in ledger.columns:
        return ledger.select("file_path", "processed_at",
                             F.coalesce("batch_id", F.lit(0)).cast("long").alias("batch_id"))
    return ledger.select("file_path", "processed_at", F.lit(0).cast("long").alias("batch_id"))


def next_batch_id(ledger: DataFrame) -> int:
    """One more than the highest recorded batch id (0 for an empty ledger means the first run is 1)."""
    top = with_batch_ids(ledger).agg(F.max("batch_id")).first()[0]
    return (top or 0) + 1
