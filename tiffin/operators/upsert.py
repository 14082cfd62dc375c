"""Keyed upsert (merge) for plain Parquet tables.

Matched target rows are replaced whole by the source row, unmatched source rows
are inserted, nothing is deleted. Key equality is null-safe, so a NULL key is
one key and a rerun with the same source is idempotent. The plan is one
anti-join (a shuffle on the key, or a broadcast of a small source) and a union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
           matched: DataFrame | None = None) -> DataFrame:
    """Target rows whose key is absent from the source, plus every source row.

    ``matched`` may give the keys that both have, where these are known: they are often few
    beside those of the source, and the target then need not be shuffled to leave them out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    src_keys = (source if matched is None else matched).select(*[F.col(k).alias(f"_src_{k}") for k in keys])
    cond = None
    for k in keys:
        term = target[k].eqNullSafe(src_keys[f"_src_{k}"])
        cond = term if cond is None else cond & term
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=False)
