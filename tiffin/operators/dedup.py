"""Keep one row per key, chosen by an explicit ordering.

The winner is the row that is greatest by a list of ordering columns, each
compared descending with NULLs last, so it never depends on partitioning. It is
computed as ``max(struct(ordering..., payload...))`` grouped by the key: a
partial aggregate runs before the shuffle, so even a key holding a third of all
rows is reduced inside each map task and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
                   keep: Sequence[str] | None = None, count_versions: Sequence[str] | None = None,
                   versions_name: str = "versions") -> DataFrame:
    """One row per key: the greatest by ``order_by`` (each descending, NULLs last).

    ``keep`` lists the columns to return besides the key (default: all others).
    When ``count_versions`` is given, ``versions_name`` counts the distinct
    combinations of those columns the key had.
    NULL keys form one group, as in SQL grouping.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = [c for c in (keep or df.columns) if c not in keys]
    ordering = [c for c in order_by if c not in keys]
    # A kept column that is also an ordering column is carried once, as its ordering field,
    # so the shuffled struct holds each value only once.
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(ordering)]
    fields += [F.col(c).alias(f"_k_{c}") for c in keep if c not in ordering]
    aggs = [F.max(F.struct(*fields)).alias("_w")]
    if count_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in count_versions]))
                    .alias(versions_name))
    out = df.groupBy(*keys).agg(*aggs)

    def field(c):
        return f"_w._o{ordering.index(c)}" if c in ordering else f"_w._k_{c}"
    cols = [F.col(k) for k in keys] + [F.col(field(c)).alias(c) for c in keep]
    if count_versions:
        cols.append(F.col(versions_name))
    return out.select(*cols)
