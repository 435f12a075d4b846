"""Text sinks for products and component sizes.

All sinks refuse to overwrite an existing folder (Spark's default save mode), so a re-run
never silently replaces a result. Sorted sinks write part files in key order: a range-
partitioned sort makes part ``k`` hold keys below those of part ``k+1``, so reading the
parts in name order gives the sorted file. ``single_file`` funnels everything through one
task and is meant for small results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.text import size_line, sorted_matrix_line, tuple_matrix_line


def _write_text(lines: DataFrame, path: str, single_file: bool) -> None:
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def sorted_matrix_lines(m: DataFrame) -> DataFrame:
    """``(i, j, line)`` with ``line = 'i , j<TAB>,v'``."""
    return m.select("i", "j", sorted_matrix_line(F.col("i"), F.col("j"), F.col("v")).alias("line"))


def tuple_matrix_lines(m: DataFrame) -> DataFrame:
    """``(i, j, line)`` with ``line = '(i,j,v)'``."""
    return m.select("i", "j", tuple_matrix_line(F.col("i"), F.col("j"), F.col("v")).alias("line"))


def write_matrix(m: DataFrame, path: str, single_file: bool = False) -> None:
    """Write cells as ``i , j<TAB>,v`` lines in numeric (i, j) order.

    Numbers go through the sort; their text is made from the sorted rows.
    """
    _write_text(sorted_matrix_lines(m.select("i", "j", "v").orderBy("i", "j")).select("line"), path, single_file)


def write_matrix_tuples(m: DataFrame, path: str) -> None:
    """Write cells as unordered ``(i,j,v)`` lines."""
    tuple_matrix_lines(m).select("line").write.mode("errorifexists").text(path)


def write_component_sizes(sizes: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``component<TAB>,size`` lines in numeric component order."""
    lines = sizes.orderBy("component").select(size_line(F.col("component"), F.col("size")).alias("line"))
    _write_text(lines, path, single_file)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written text folder as ``(line)``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_back_sorted_matrix(spark: SparkSession, path: str) -> DataFrame:
    """``(i, j, v, line)`` from ``i , j<TAB>,v`` lines."""
    parts = F.split(F.col("line"), ",")
    return read_text_lines(spark, path).select(
        F.trim(parts[0]).cast("bigint").alias("i"),
        F.trim(parts[1]).cast("bigint").alias("j"),
        F.trim(parts[2]).cast("double").alias("v"),
        "line")


def read_back_tuple_matrix(spark: SparkSession, path: str) -> DataFrame:
    """``(i, j, v, line)`` from ``(i,j,v)`` lines."""
    parts = F.split(F.regexp_replace(F.col("line"), r"[()]", ""), ",")
    return read_text_lines(spark, path).select(
        parts[0].cast("bigint").alias("i"), parts[1].cast("bigint").alias("j"),
        parts[2].cast("double").alias("v"), "line")


def read_back_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``(component, size, line)`` from ``component<TAB>,size`` lines."""
    parts = F.split(F.col("line"), "\t,")
    return read_text_lines(spark, path).select(
        parts[0].cast("bigint").alias("component"), parts[1].cast("bigint").alias("size"), "line")


def write_adjacency(adj: DataFrame, path: str) -> None:
    """Write ``(id, neighbors)`` rows as ``id,n1,n2,...`` lines, the graph jobs' input format."""
    line = F.concat_ws(",", F.col("id").cast("string"), F.col("neighbors").cast("array<string>"))
    adj.select(line.alias("line")).write.mode("errorifexists").text(path)
