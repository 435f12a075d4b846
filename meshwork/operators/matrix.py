"""Sparse matrices as coordinate tables ``(i bigint, j bigint, v double)``.

An absent cell is zero and no shape is stored. Operands and results share one schema, so
products chain. Repeated coordinates are never deduplicated: every entry takes part in a
product, so repeats act as their sum. A product cell exists exactly when at least one pair of
entries meets on the inner index, even when the terms cancel to zero; zero is always +0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshwork.functions.text import positive_zero
from meshwork.operators import skew
from meshwork.operators.iterate import Stager

MATRIX_SCHEMA = "i bigint, j bigint, v double"


def stored_matrix(cells: DataFrame, name: str) -> DataFrame:
    """Entries of one matrix of a ``(matrix, i, j, v)`` store; rows with null v are not entries."""
    return (cells.filter((F.col("matrix") == name) & F.col("v").isNotNull())
            .select(F.col("i").cast("bigint"), F.col("j").cast("bigint"), F.col("v").cast("double")))


def transpose(m: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def inner_fanout(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per shared inner index x: entries of ``m`` in column x, of ``n`` in row x, and their pairs.

    ``(inner, a_entries, b_entries, terms)``; only indices present on both sides appear. This is
    the skew profile of ``m x n``: ``terms`` is the number of partial products x generates.
    """
    a = m.groupBy(F.col("j").alias("inner")).agg(F.count(F.lit(1)).alias("a_entries"))
    b = n.groupBy(F.col("i").alias("inner")).agg(F.count(F.lit(1)).alias("b_entries"))
    return a.join(b, "inner").withColumn("terms", F.col("a_entries") * F.col("b_entries"))


def _joined_terms(m: DataFrame, n: DataFrame, rows_per_task: int) -> DataFrame:
    left = m.select(F.col("i"), F.col("j").alias("_x"), F.col("v").alias("_mv"))
    right = n.select(F.col("i").alias("_x"), F.col("j").alias("_k"), F.col("v").alias("_nv"))
    left_counts = left.groupBy("_x").agg(F.count(F.lit(1)).alias("n"))
    right_counts = right.groupBy("_x").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_keys_two_sided(left_counts, right_counts, "_x", rows_per_task)
    terms = total_terms(m, n)
    tasks = max(int(m.sparkSession.conf.get("spark.sql.shuffle.partitions")), terms // rows_per_task + 1) if terms > rows_per_task else None
    return skew.grid_join(left, right, "_x", hot, "inner",
                          left_spread=["i", "_mv"], right_spread=["_k", "_nv"], tasks=tasks)


def partial_products(m: DataFrame, n: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """Every term ``m[i,x] * n[x,j]`` of the product, one row per pair of entries sharing x.

    A many-to-many equi-join on the inner index. Inner indices whose pair count exceeds
    ``rows_per_task`` are spread over several tasks (see ``skew.grid_join``), and the terms are counted
    first, so that a task makes about ``rows_per_task`` of them at most, however small the operands.
    """
    t = _joined_terms(m, n, rows_per_task)
    return t.select("i", F.col("_k").alias("j"), (F.col("_mv") * F.col("_nv")).alias("v"))


def sum_cells(products: DataFrame) -> DataFrame:
    """One row per coordinate with the sum of its values; zero sums are kept as +0.0."""
    return (products.groupBy("i", "j").agg(F.sum("v").alias("v"))
            .select("i", "j", positive_zero(F.col("v")).alias("v")))


def sort_row_major(m: DataFrame) -> DataFrame:
    """Cells ordered numerically by row, then column (a global sort by range partitioning)."""
    return m.orderBy("i", "j")


def matmul(m: DataFrame, n: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK, without: DataFrame | None = None) -> DataFrame:
    """Sparse product ``C[i,j] = sum_x m[i,x] * n[x,j]`` over coordinate tables.

    One join on the inner index and one aggregation by output cell. Spark aggregates each
    task's terms before the shuffle (partial aggregation), so only partial cell sums move.
    With ``without (i, j)``, the product leaves those cells out; it is then built row by row
    (``_product_by_row``), which moves less where most cells have few terms.
    """
    if without is not None:
        return _product_by_row(m, n, without, rows_per_task)
    return sum_cells(partial_products(m, n, rows_per_task))


def _product_by_row(m: DataFrame, n: DataFrame, without: DataFrame, rows_per_task: int) -> DataFrame:
    """``m x n`` without the cells ``without (i, j)``.

    Rows of the product are dealt into groups, each built by one task. An inner index goes to a group
    once, as the list of its entries there in ``m`` and the list of its entries in ``n``; they are
    multiplied and summed on arrival. So no term is shuffled, however many an index makes. Columns are
    dealt into as many blocks as the longest row needs, and a task gets about ``rows_per_task`` terms.
    """
    left = m.select("i", F.col("j").alias("_x"), "v")
    widths = n.groupBy(F.col("i").alias("_x")).agg(F.count(F.lit(1)).alias("_width"))
    size = (skew.lookup_join(left.select("i", "_x"), widths, "_x", "inner", rows_per_task).groupBy("i").agg(F.sum("_width").alias("terms"))
            .agg(F.coalesce(F.max("terms"), F.lit(0)).alias("longest"), F.coalesce(F.sum("terms"), F.lit(0)).alias("terms")).first())
    blocks = size["longest"] // rows_per_task + 1
    tasks = max(int(m.sparkSession.conf.get("spark.sql.shuffle.partitions")), size["terms"] // rows_per_task + 1)
    group = F.pmod(F.xxhash64("i"), F.lit(tasks)).alias("_group")
    block = F.pmod(F.xxhash64("j"), F.lit(blocks)).alias("_block")
    columns = left.select("_x", group, F.struct("i", "v").alias("_cell")).groupBy("_x", "_group").agg(F.collect_list("_cell").alias("_column"))
    lists = (n.select(F.col("i").alias("_x"), block, F.struct("j", "v").alias("_cell"))
             .groupBy("_x", "_block").agg(F.collect_list("_cell").alias("_cells"))
             .select("_x", "_block", F.col("_cells.j").alias("_js"), F.col("_cells.v").alias("_vs")))
    sent = (left.groupBy("_x").agg(F.count(F.lit(1)).alias("_n")).join(widths, "_x")
            .select("_x", (F.least("_n", F.lit(tasks)) * F.col("_width")).alias("_sent")))
    hot = skew.hot_keys_one_sided(sent, "_x", "_sent", rows_per_task)
    met = (skew.grid_join(columns, lists, "_x", hot, "inner", left_spread=["_group"], right_spread=["_block"])
           .select("_group", "_block", "_column", "_js", "_vs", F.lit(False).alias("_out")))
    out = without.select(group, block, F.array(F.struct("i", F.lit(None).cast("double").alias("v"))).alias("_column"),
                         F.array("j").alias("_js"), F.lit(None).cast("array<double>").alias("_vs"), F.lit(True).alias("_out"))
    return (met.unionByName(out).repartition(tasks, "_group", "_block")
            .select("_group", "_block", "_vs", "_out", "_js", F.explode("_column").alias("_left"))
            .select("_group", "_block", "_vs", "_out", "_left", F.posexplode("_js").alias("_at", "j"))
            .groupBy("_group", "_block", F.col("_left.i").alias("i"), "j")
            .agg(F.sum(F.col("_left.v") * F.col("_vs")[F.col("_at")]).alias("v"), F.max("_out").alias("_out"))
            .filter(~F.col("_out")).select("i", "j", positive_zero(F.col("v")).alias("v")))


def product_terms(m: DataFrame, n: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """Product cells with their term counts: ``(i, j, v, terms)``."""
    return (partial_products(m, n, rows_per_task)
            .groupBy("i", "j").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("terms"))
            .select("i", "j", positive_zero(F.col("v")).alias("v"), "terms"))


def total_terms(m: DataFrame, n: DataFrame) -> int:
    """Number of partial products of ``m x n`` (a small aggregate; used to order chains)."""
    row = inner_fanout(m, n).agg(F.sum("terms").alias("t")).first()
    return int(row["t"] or 0)


def matmul_chain(*mats: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """Product of a chain of matrices; the result does not depend on the evaluation order.

    For three operands the pair with fewer partial products is multiplied first (a cheap
    per-index count decides); longer chains are folded the same way, greedily. Intermediate
    products are written once under the shared working folder and read back, so the next
    product's skew counts and its join do not compute them twice.
    """
    ops = list(mats)
    if not ops:
        raise ValueError("matmul_chain needs at least one matrix")
    stager = None
    while len(ops) > 1:
        if len(ops) == 2:
            return matmul(ops[0], ops[1], rows_per_task)
        costs = [total_terms(ops[k], ops[k + 1]) for k in range(len(ops) - 1)]
        k = costs.index(min(costs))
        if stager is None:
            stager = Stager(ops[0].sparkSession, "chain", keep=len(ops))
        ops[k:k + 2] = [stager.stage(matmul(ops[k], ops[k + 1], rows_per_task), pinned=True)]
    return ops[0]


def matrix_power(m: DataFrame, k: int, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """``m`` multiplied by itself ``k`` times (k >= 1), left to right.

    Intermediate powers are written once under the shared working folder and read back.
    """
    if k < 1:
        raise ValueError("power must be at least 1")
    out = m
    stager = Stager(m.sparkSession, "power", keep=k) if k > 2 else None
    for step in range(k - 1):
        out = matmul(out, m, rows_per_task)
        if stager is not None and step < k - 2:
            out = stager.stage(out, pinned=True)
    return out


def gram(m: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """``m^T m``: weights between columns of ``m`` that share a row (symmetric)."""
    return matmul(transpose(m), m, rows_per_task)


def approx_product_cells(m: DataFrame, n: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate of the number of cells of ``m x n`` from its operands, without any partial product.

    Each inner index gets a HyperLogLog sketch of its columns in ``n``. A row of the product has
    the columns of all inner indices in that row of ``m``, so its sketch is the union of theirs.
    ``precision`` is the binary logarithm of a sketch's registers (12: about 1.6% error a row).
    """
    columns = n.groupBy(F.col("i").alias("j")).agg(F.hll_sketch_agg("j", precision).alias("_columns"))
    rows = m.select("i", "j").distinct().join(columns, "j").groupBy("i").agg(F.hll_union_agg("_columns").alias("_columns"))
    return rows.agg(F.coalesce(F.sum(F.hll_sketch_estimate("_columns")), F.lit(0)).cast("double").alias("cells"))


def top_fanout(m: DataFrame, n: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` inner indices generating most partial products: ``(rank, inner, a_entries, b_entries, terms)``.

    Ordered by terms descending, then index ascending. The ``k`` rows are picked with a
    per-task top-k (no global sort) before they are numbered.
    """
    fan = inner_fanout(m, n).filter(F.col("terms") > 0)
    top = fan.orderBy(F.col("terms").desc(), F.col("inner")).limit(k)
    w = Window.orderBy(F.col("terms").desc(), F.col("inner"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "inner", "a_entries", "b_entries", "terms")


def cancelled_cells(m: DataFrame, n: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """Cells of ``m x n`` that exist but sum exactly to zero: ``(i, j, terms)``."""
    return (product_terms(m, n, rows_per_task)
            .filter(F.col("v") == 0).select("i", "j", "terms"))


def consolidate_store(cells: DataFrame) -> DataFrame:
    """One entry per ``(matrix, i, j)`` of a coordinate store: the sum of its entries and their count.

    Rows with null v are not entries. Zero sums are kept as +0.0.
    """
    return (cells.filter(F.col("v").isNotNull())
            .groupBy("matrix", "i", "j")
            .agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("entries"))
            .select("matrix", "i", "j", positive_zero(F.col("v")).alias("v"), "entries"))


def store_profile(cells: DataFrame) -> DataFrame:
    """Size and index ranges of each matrix of a ``(matrix, i, j, v)`` store.

    Cell-level sums are computed first (one shuffle by cell, partially aggregated), then one
    row per matrix. ``cells`` counts distinct coordinates among entries and ``zero_cells``
    those whose entries sum to zero.
    """
    per_cell = (cells.groupBy("matrix", "i", "j")
                .agg(F.count("v").alias("n_entries"),
                     F.count(F.lit(1)).alias("n_rows"),
                     F.sum("v").alias("total")))
    has = F.col("n_entries") > 0
    return (per_cell.groupBy("matrix").agg(
        F.sum("n_entries").cast("bigint").alias("entries"),
        F.sum(F.col("n_rows") - F.col("n_entries")).cast("bigint").alias("null_values"),
        F.count_if(has).cast("bigint").alias("cells"),
        F.count_distinct(F.when(has, F.col("i"))).alias("rows_used"),
        F.count_distinct(F.when(has, F.col("j"))).alias("cols_used"),
        F.min(F.when(has, F.col("i"))).alias("min_i"),
        F.max(F.when(has, F.col("i"))).alias("max_i"),
        F.min(F.when(has, F.col("j"))).alias("min_j"),
        F.max(F.when(has, F.col("j"))).alias("max_j"),
        F.count_if(has & (F.col("total") == 0)).cast("bigint").alias("zero_cells")))
