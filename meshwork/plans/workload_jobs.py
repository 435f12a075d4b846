"""The single operators, one by one, on the order-line workload.

The workload: ``m`` is supplier x part (quantities of returned lines), ``n`` is part x supplier
(quantity - 25 of accepted lines), and the part graph links two parts when one order holds at
least 41 of each. Each function runs one operator of the library over it, so every operator
can be checked on its own against the expected-result SQL in ``workload_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import graph as g
from meshwork.operators import matrix as mx
from meshwork.plans.graph_jobs import part_memberships
from meshwork.plans.matrix_jobs import lineitem_operands
from meshwork.session import work_path
from meshwork.sources import sinks


def workload_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partial product of ``m x n``."""
    m, n = lineitem_operands(spark, tables_dir)
    return mx.partial_products(m, n)


def workload_summed_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``m`` with its repeated cells summed."""
    m, _ = lineitem_operands(spark, tables_dir)
    return mx.sum_cells(m)


def workload_sorted_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``m x n`` in row-major order."""
    m, n = lineitem_operands(spark, tables_dir)
    return mx.sort_row_major(mx.matmul(m, n))


def workload_product_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """``m x n`` written as sorted ``i , j<TAB>,v`` lines; the raw lines read back."""
    out_path = out_path or work_path(spark, "workload-sorted")
    m, n = lineitem_operands(spark, tables_dir)
    sinks.write_matrix(mx.matmul(m, n), out_path)
    return sinks.read_text_lines(spark, out_path)


def workload_product_tuples(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """``m x n`` written as ``(i,j,v)`` lines; the raw lines read back."""
    out_path = out_path or work_path(spark, "workload-tuples")
    m, n = lineitem_operands(spark, tables_dir)
    sinks.write_matrix_tuples(mx.matmul(m, n), out_path)
    return sinks.read_text_lines(spark, out_path)


def part_graph_initial_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every part-graph vertex in its own group."""
    _, vertices = part_memberships(spark, tables_dir)
    return g.init_labels(vertices)


def part_graph_round_one_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part-graph labels after one propagation round."""
    mem, vertices = part_memberships(spark, tables_dir)
    return g.propagate_over_groups(mem, vertices, 1)


def part_graph_round_one_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per label after one propagation round."""
    return g.component_sizes(part_graph_round_one_labels(spark, tables_dir))


def part_graph_size_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Five-round part-graph sizes written as ``component<TAB>,size`` lines; the raw lines read back."""
    out_path = out_path or work_path(spark, "workload-sizes")
    mem, vertices = part_memberships(spark, tables_dir)
    sinks.write_component_sizes(g.component_sizes(g.propagate_over_groups(mem, vertices, 5)), out_path)
    return sinks.read_text_lines(spark, out_path)


def part_graph_converged_size_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Component sizes of the part graph written as ``component<TAB>,size`` lines; the raw lines read back."""
    out_path = out_path or work_path(spark, "workload-converged-sizes")
    mem, vertices = part_memberships(spark, tables_dir)
    labels = g.connected_components(g.star_edges(mem), vertices)
    sinks.write_component_sizes(g.component_sizes(labels), out_path)
    return sinks.read_text_lines(spark, out_path).select(F.col("line"))
