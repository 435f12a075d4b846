"""Runnable matrix jobs over a folder of tables.

Each ``*(spark, tables_dir)`` function reads the raw tables it needs from ``tables_dir`` and
returns its result as a DataFrame; jobs that write files also take an output folder and
default to a fresh folder under ``spark.checkpoint.dir``.

Tables used: ``matrix_cells (matrix, i, j, v)`` — stored coordinate matrices A (rows x inner),
B (inner x columns), C (B's columns x topics) and S (page links); ``matrix_lines (matrix,
file, line_no, line)`` — raw ``i,j,v`` text lines of matrices M, N and uploads;
``lineitem`` — order lines used to build a supplier/part test workload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import matrix as mx
from meshwork.sources import sinks
from meshwork.sources.lines import MATRIX_LINE_KEY, distinct_lines, split_matrix_lines, stored_operands
from meshwork.sources.tables import read_table
from meshwork.plans.stages import completed_attempt, run_stage, written_once
from meshwork.session import work_path


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_cells")


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return mx.stored_matrix(_cells(spark, tables_dir), name)


def stored_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A x B of the stored matrices, every reached cell kept (zero sums as +0.0)."""
    return mx.matmul(_stored(spark, tables_dir, "A"), _stored(spark, tables_dir, "B"))


def stored_chain_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A x B x C: row-by-topic weights; the cheaper first product is chosen at run time."""
    a, b, c = (_stored(spark, tables_dir, name) for name in ("A", "B", "C"))
    return mx.matmul_chain(a, b, c)


def link_matrix_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S^3: weighted counts of three-step paths between pages."""
    return mx.matrix_power(_stored(spark, tables_dir, "S"), 3)


def column_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A^T A: weights between columns of A that share a row."""
    return mx.gram(_stored(spark, tables_dir, "A"))


def consolidated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per (matrix, i, j) holding the sum of its repeated entries and their count."""
    return mx.consolidate_store(_cells(spark, tables_dir))


def write_consolidated_store(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the consolidated store as a Parquet table partitioned by matrix; return it read back."""
    out_path = out_path or work_path(spark, "consolidated-store")
    consolidated_cells(spark, tables_dir).write.mode("errorifexists").partitionBy("matrix").parquet(out_path)
    return spark.read.parquet(out_path).select("matrix", "i", "j", "v", "entries")


def _consolidated(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return mx.sum_cells(_stored(spark, tables_dir, name))


def export_sorted_a(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write A, consolidated, as sorted ``i , j<TAB>,v`` lines; return ``(i, j, line)`` read back."""
    out_path = out_path or work_path(spark, "export-sorted")
    sinks.write_matrix(_consolidated(spark, tables_dir, "A"), out_path)
    return sinks.read_back_sorted_matrix(spark, out_path).select("i", "j", "line")


def export_tuples_b(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write B, consolidated, as ``(i,j,v)`` lines; return ``(i, j, line)`` read back."""
    out_path = out_path or work_path(spark, "export-tuples")
    sinks.write_matrix_tuples(_consolidated(spark, tables_dir, "B"), out_path)
    return sinks.read_back_tuple_matrix(spark, out_path).select("i", "j", "line")


def stored_matrix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, nulls, cells, index ranges and zero cells of each stored matrix."""
    return mx.store_profile(_cells(spark, tables_dir))


def inner_index_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 inner indices of A x B generating the most partial products."""
    return mx.top_fanout(_stored(spark, tables_dir, "A"), _stored(spark, tables_dir, "B"), 20)


def cancelled_product_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of A x B that exist but sum exactly to zero, with their term counts."""
    return mx.cancelled_cells(_stored(spark, tables_dir, "A"), _stored(spark, tables_dir, "B"))


def estimated_product_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the cell count of A x B from sketches of its operands."""
    return mx.approx_product_cells(_stored(spark, tables_dir, "A"), _stored(spark, tables_dir, "B"))


# ---------------------------------------------------------------- lineitem workload


def lineitem_operands(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Supplier-by-part quantities of returned lines and part-by-supplier (quantity - 25) of accepted lines."""
    li = read_table(spark, tables_dir, "lineitem")
    m = (li.filter((F.col("l_returnflag") == "R") & F.col("l_suppkey").isNotNull()
                   & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull())
         .select(F.col("l_suppkey").cast("bigint").alias("i"), F.col("l_partkey").cast("bigint").alias("j"),
                 F.col("l_quantity").cast("double").alias("v")))
    n = (li.filter((F.col("l_returnflag") == "A") & F.col("l_suppkey").isNotNull()
                   & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull())
         .select(F.col("l_partkey").cast("bigint").alias("i"), F.col("l_suppkey").cast("bigint").alias("j"),
                 (F.col("l_quantity").cast("double") - 25).alias("v")))
    return m, n


def lineitem_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier x supplier product through shared parts."""
    m, n = lineitem_operands(spark, tables_dir)
    return mx.matmul(m, n)


# ---------------------------------------------------------------- file-to-file product


def _lines_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "matrix_lines").filter(F.col("matrix") == name)
    return distinct_lines(lines, MATRIX_LINE_KEY)


def multiply_lines(m_lines: DataFrame, n_lines: DataFrame, out_path: str, tuples: bool = False,
                   single_file: bool = False) -> DataFrame:
    """Validate, multiply and write two matrices given as line tables ``(file, line_no, line)``.

    Any malformed line fails the job, naming its file and line, before anything is written.
    Writes sorted ``i , j<TAB>,v`` lines, or unordered ``(i,j,v)`` lines with ``tuples``.
    Returns the product.
    """
    m, n = stored_operands(m_lines, n_lines)
    product = mx.matmul(m, n)
    if tuples:
        sinks.write_matrix_tuples(product, out_path)
    else:
        sinks.write_matrix(product, out_path, single_file)
    return product


def multiply_files(spark: SparkSession, m_path: str, n_path: str, out_path: str, tuples: bool = False,
                   single_file: bool = False) -> None:
    """File-to-file product of two folders of ``i,j,v`` text files."""
    from meshwork.sources.lines import text_lines
    multiply_lines(text_lines(spark, m_path), text_lines(spark, n_path), out_path, tuples, single_file)


def multiply_matrix_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """M x N from the M and N line tables, written as sorted lines; returns the written cells."""
    out_path = out_path or work_path(spark, "product-sorted")
    multiply_lines(_lines_of(spark, tables_dir, "M"), _lines_of(spark, tables_dir, "N"), out_path)
    return sinks.read_back_sorted_matrix(spark, out_path).select("i", "j", "v")


def multiply_matrix_lines_tuples(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """M x N from the M and N line tables, written as ``(i,j,v)`` lines; returns the written cells."""
    out_path = out_path or work_path(spark, "product-tuples")
    multiply_lines(_lines_of(spark, tables_dir, "M"), _lines_of(spark, tables_dir, "N"), out_path, tuples=True)
    return sinks.read_back_tuple_matrix(spark, out_path).select("i", "j", "v")


# ---------------------------------------------------------------- resumable two-stage product

def stage_partial_products(spark: SparkSession, m_lines: DataFrame, n_lines: DataFrame, staging: str) -> str:
    """First stage: every partial product ``(i, j, v)``; reused when a completed attempt exists."""
    done = completed_attempt(spark, staging, "terms")
    if done:
        return done
    m, n = stored_operands(m_lines, n_lines)
    return run_stage(spark, mx.partial_products(m, n), staging, "terms")


def multiply_lines_resumable(spark: SparkSession, m_lines: DataFrame, n_lines: DataFrame,
                             staging: str, out_path: str) -> DataFrame:
    """Two-stage product: stage the partial products, then sum them and write sorted lines.

    Started again with the same ``staging`` folder after a stop, a completed first stage is
    reused and an incomplete one is redone, so no term is lost or counted twice. The lines go to
    a folder of their own under ``out_path``.
    """
    terms_path = stage_partial_products(spark, m_lines, n_lines, staging)
    product = mx.sum_cells(spark.read.parquet(terms_path))
    written = written_once(spark, lambda folder: sinks.write_matrix(product, folder), out_path, staging)
    return sinks.read_back_sorted_matrix(spark, written).select("i", "j", "v")


def multiply_matrix_lines_resumable(spark: SparkSession, tables_dir: str, staging: str | None = None,
                                    out_path: str | None = None) -> DataFrame:
    """M x N through the resumable two-stage job; returns the written cells."""
    base = work_path(spark, "product-resumable")
    return multiply_lines_resumable(spark, _lines_of(spark, tables_dir, "M"), _lines_of(spark, tables_dir, "N"),
                                    staging or f"{base}/staging", out_path or f"{base}/out")


# ---------------------------------------------------------------- loading lines


def matrix_line_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of every matrix line table row."""
    return split_matrix_lines(read_table(spark, tables_dir, "matrix_lines"))
