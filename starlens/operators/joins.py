"""Joins of a large row table to a lookup table keyed one row per key.

A plain shuffle join sends every row of a key to one task, so a product
holding a third of all reviews would make one task do a third of the work.
``lookup_join`` splits such hot keys:

* The caller passes the number of big-side rows per key: the trust
  aggregates already hold it (no extra pass), and for review ids it comes
  from a narrow count of one column (``hot_keys_from_counts``).
* Keys with more than ``rows_per_task`` rows get a fan-out f = ceil(rows /
  rows_per_task). There are at most total_rows / rows_per_task such keys, a
  proven bound, so that table is broadcast.
* Big-side rows of a hot key get a salt in [0, f) from a hash of their
  content plus the index of the task that reads them. Both are the same
  when a lost task is recomputed, so a retry routes every row exactly as
  before; identical copies of one row, however many, arrive spread over the
  input's many partitions and so over many salts. The lookup row of a hot
  key is repeated f times, once per salt. Other keys keep salt 0 and are
  joined as usual.

Without key counts or hot keys the helper is a plain left join and relies
on adaptive execution's skew-join splitting, which needs no statistics up
front.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one task is expected to handle comfortably.
DEFAULT_ROWS_PER_TASK = 2_000_000

# Salts over which rows without a key are spread.
UNMATCHED_SALTS = 10_000


def _key_condition(left: DataFrame, right: DataFrame, keys, null_safe_keys, prefix: str):
    cond = None
    for k in keys:
        r = right[prefix + k]
        part = left[k].eqNullSafe(r) if k in null_safe_keys else (left[k] == r)
        cond = part if cond is None else cond & part
    return cond


def hot_keys_from_counts(counts: DataFrame, keys, count_col: str,
                         rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and their fan-out ceil(rows / rows_per_task).

    At most total_rows / rows_per_task keys qualify, which bounds the table.
    """
    return counts.where(F.col(count_col) > rows_per_task).select(
        *keys, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias("_fanout")
    )


def lookup_join(big: DataFrame, lookup: DataFrame, keys, *, key_counts: str = None,
                hot_keys: DataFrame = None, null_safe_keys=(), spread_by=None,
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Left join ``big`` to ``lookup`` (at most one row per key), salting hot keys.

    Hot keys come from ``hot_keys`` (keys plus ``_fanout``, see
    ``hot_keys_from_counts``) or from ``key_counts``, a column of ``lookup``
    holding how many ``big`` rows carry each key (not part of the output).
    Keys in ``null_safe_keys`` match NULL to NULL. Rows with any other NULL key
    match nothing, so they are spread over many tasks. Salts come from the
    columns ``spread_by`` (default: all), which the join then has to carry.
    """
    keys = list(keys)
    null_safe_keys = set(null_safe_keys)
    prefix = "_lk_"
    values = [c for c in lookup.columns if c not in keys and c != key_counts]

    if key_counts is None and hot_keys is None:
        right = lookup.select(*[F.col(k).alias(prefix + k) for k in keys], *values)
        cond = _key_condition(big, right, keys, null_safe_keys, prefix)
        return big.join(right, cond, "left").select(*big.columns, *values)

    if hot_keys is None:
        hot_keys = hot_keys_from_counts(lookup, keys, key_counts, rows_per_task)
    hot = F.broadcast(hot_keys.select(*[F.col(k).alias(prefix + k) for k in keys], "_fanout"))

    with_fanout = big.join(hot, _key_condition(big, hot, keys, null_safe_keys, prefix), "left")
    spread = F.xxhash64(*[F.col(c) for c in spread_by or big.columns], F.spark_partition_id())
    unmatched = F.lit(False)
    for k in set(keys) - null_safe_keys:
        unmatched = unmatched | F.col(k).isNull()
    salted = with_fanout.select(
        *big.columns,
        F.when(unmatched, F.pmod(spread, F.lit(UNMATCHED_SALTS)).cast("int"))
        .when(F.col("_fanout").isNull(), F.lit(0)).otherwise(
            F.pmod(spread, F.col("_fanout")).cast("int")
        ).alias("_salt"),
    )

    lookup_fanout = lookup.join(hot, _key_condition(lookup, hot, keys, null_safe_keys, prefix),
                                "left")
    right = lookup_fanout.select(
        *[F.col(k).alias(prefix + k) for k in keys],
        *values,
        F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col("_fanout"), F.lit(1)) - 1)
        ).alias(prefix + "salt"),
    )
    cond = _key_condition(salted, right, keys, null_safe_keys, prefix) & (
        salted["_salt"] == right[prefix + "salt"]
    )
    return salted.join(right, cond, "left").select(*big.columns, *values)
