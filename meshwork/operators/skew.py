"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge or hash join sends every row of one key to one task. When a key holds a third
of a table (a celebrity account, a hot inner index) that task does a third of the work, and
for a many-to-many join it also emits a third of the output. ``grid_join`` splits such keys:
the rows of a hot key on the left are spread over ``p`` buckets and those on the right over
``q`` buckets, each left bucket meets each right bucket once, so a hot key's pairs are spread
over ``p * q`` tasks and every pair is still produced exactly once.

Hot keys come from per-key counts that the callers compute anyway (partial aggregation makes
those cheap even for hot keys). A key is hot when it exceeds both what one task should handle and
an average shuffle partition. Fewer keys than shuffle partitions can do so, which bounds the
hot-key table that is broadcast; every other key is smaller than an average partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pairs one task should produce for a split key.
ROWS_PER_TASK = 2_000_000

_P, _Q, _R, _C = "_grid_p", "_grid_q", "_grid_r", "_grid_c"


def _ceil_div(a: Column, b: int | Column) -> Column:
    return F.ceil(a.cast("double") / F.lit(b) if isinstance(b, int) else a.cast("double") / b).cast("int")


def _above_average(counts: DataFrame, count: str, rows_per_task: int) -> DataFrame:
    """Rows whose count exceeds one task's share and an average shuffle partition."""
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    average = counts.select(F.sum(count).cast("double") / partitions).scalar()
    return counts.filter((F.col(count) > rows_per_task) & (F.col(count) > average))


def hot_keys_one_sided(counts: DataFrame, key: str, count_col: str,
                       rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hot-key table for a join of a many-rows-per-key side with a one-row-per-key side.

    ``counts`` holds ``key`` and the row count of the many side; hot keys
    are split into ``ceil(count / rows_per_task)`` buckets on the left (many) side.
    """
    hot = _above_average(counts, count_col, rows_per_task)
    return hot.select(F.col(key), _ceil_div(F.col(count_col), rows_per_task).alias(_P), F.lit(1).alias(_Q))


def hot_keys_two_sided(left_counts: DataFrame, right_counts: DataFrame, key: str,
                       rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hot-key table for a many-to-many join from both sides' per-key row counts.

    ``left_counts`` and ``right_counts`` hold ``key`` and ``n``. A hot key with ``a * b`` pairs gets a ``p x q`` grid with ``p * q >= a * b / rows_per_task``,
    shaped so that both sides are replicated about equally (``p / q ~ a / b``).
    """
    both = (left_counts.withColumnRenamed("n", "_a")
            .join(right_counts.withColumnRenamed("n", "_b"), key)
            .withColumn("_pairs", F.col("_a") * F.col("_b")))
    both = _above_average(both, "_pairs", rows_per_task)
    cells = F.ceil(F.col("_pairs").cast("double") / F.lit(rows_per_task))
    p = F.least(F.col("_a"), F.greatest(F.lit(1), F.ceil(F.sqrt(cells * F.col("_a") / F.col("_b"))))).cast("int")
    return (both.withColumn(_P, p)
            .withColumn(_Q, F.least(F.col("_b"), F.greatest(F.lit(1), F.ceil(cells / F.col(_P)))).cast("int"))
            .select(key, _P, _Q))


def grid_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame | None, how: str = "inner",
              left_spread: list[str] | None = None, right_spread: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``, splitting the keys listed in ``hot``.

    ``hot`` has ``key``, ``_grid_p`` and ``_grid_q`` and must be small (use the ``hot_keys_*``
    helpers, which bound it). Left rows of a hot key go to bucket ``hash(left_spread) % p`` and
    are copied to all ``q`` right buckets; right rows the other way round. Buckets are chosen
    from row content, so a re-run task places every row where it was before. ``how`` may be
    ``inner`` or ``left``; each left row meets each right row of its key exactly once.
    ``hot=None`` (known to hold no key) is a plain join. ``tasks``, if given, is how many tasks share
    the join, for joins that make far more rows than they read: Spark sizes tasks by what they read.
    """
    def dealt(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    if hot is None:
        return dealt(left, key).join(dealt(right, key), key, how)
    if how not in ("inner", "left"):
        raise ValueError(f"grid_join supports inner and left joins, not {how!r}")
    left_spread = left_spread or [c for c in left.columns if c != key]
    right_spread = right_spread or [c for c in right.columns if c != key]
    # a left join keeps every left row once, so only the left side may be split
    q = F.col(_Q) if how == "inner" else F.lit(1)
    grid = F.broadcast(hot.select(key, _P, q.alias(_Q)))

    def side(df: DataFrame, own: str, other: str, own_bucket: str, other_bucket: str, spread: list[str]) -> DataFrame:
        own_n, other_n = F.col(own), F.col(other)
        bucket = F.when(own_n.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread), own_n)).cast("int")
        copies = F.when(other_n.isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), other_n - 1))
        return (df.join(grid, key, "left")
                .withColumn(own_bucket, bucket)
                .withColumn(other_bucket, F.explode(copies))
                .drop(_P, _Q))

    lft = side(left, _P, _Q, _R, _C, left_spread)
    rgt = side(right, _Q, _P, _C, _R, right_spread)
    return dealt(lft, key, _R, _C).join(dealt(rgt, key, _R, _C), [key, _R, _C], how).drop(_R, _C)


def nonempty_or_none(hot: DataFrame) -> DataFrame | None:
    """``hot`` if it lists any key, else None, so that joins skip the split machinery.

    Meant for hot-key tables that are already materialized (staged or persisted).
    """
    return None if hot.isEmpty() else hot


def lookup_join(facts: DataFrame, table: DataFrame, key: str, how: str = "left",
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join many ``facts`` rows per key to a ``table`` with at most one row per key, skew-safe.

    The keys holding more than ``rows_per_task`` facts (counted with a partial aggregation of
    ``facts``) are split over several tasks; ``table`` rows of those keys are copied to each.
    Use it where one key can hold a large share of the facts, such as a giant component's
    label or a celebrity account.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_keys_one_sided(counts, key, "_n", rows_per_task)
    return grid_join(facts, table, key, hot, how)
