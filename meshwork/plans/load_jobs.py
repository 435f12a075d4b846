"""Loading raw text lines into typed tables, with a quarantine for malformed lines.

Loads are idempotent: a line is identified by ``(matrix|dataset, file, line_no)`` and a line
already in the target table is never added again, so re-running a load (or re-sending a
file) adds nothing. Tables are plain Parquet folders; appends go through Spark's commit
protocol, so a failed load leaves no partial rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.text import positive_zero
from meshwork.sources.versions import committed_versions, next_version_path
from meshwork.session import path_exists, work_path
from meshwork.sources.lines import (ADJACENCY_LINE_KEY, MATRIX_LINE_KEY, split_adjacency_lines,
                                    split_matrix_lines)
from meshwork.sources.tables import read_table


def append_new(spark: SparkSession, rows: DataFrame, table_path: str, key: list[str]) -> None:
    """Append the rows whose ``key`` is not yet in the table at ``table_path``.

    A folder that a stopped first load left without any rows counts as an empty table.
    """
    if path_exists(spark, table_path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(table_path).select(*key), key, "left_anti")
    rows.write.mode("append").parquet(table_path)


def load_matrix_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load matrix lines into ``(matrix, file, line_no, i, j, v)`` and quarantine bad ones."""
    good, bad = split_matrix_lines(lines)
    append_new(spark, good, table_path, MATRIX_LINE_KEY)
    append_new(spark, bad, quarantine_path, MATRIX_LINE_KEY)
    return spark.read.parquet(table_path)


def load_adjacency_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load adjacency lines into ``(dataset, file, line_no, id, neighbors)`` and quarantine bad ones."""
    good, bad = split_adjacency_lines(lines)
    append_new(spark, good, table_path, ADJACENCY_LINE_KEY)
    append_new(spark, bad, quarantine_path, ADJACENCY_LINE_KEY)
    return spark.read.parquet(table_path)


def ingested_matrix_lines(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Every matrix line table row loaded into the typed table (bad lines quarantined)."""
    base = base or work_path(spark, "matrix-load")
    return load_matrix_lines(spark, read_table(spark, tables_dir, "matrix_lines"), f"{base}/table", f"{base}/quarantine")


def ingested_adjacency_lines(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Every graph line table row loaded into the typed table (bad lines quarantined)."""
    base = base or work_path(spark, "adjacency-load")
    return load_adjacency_lines(spark, read_table(spark, tables_dir, "graph_lines"), f"{base}/table", f"{base}/quarantine")


def quarantined_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matrix line the product job would reject, with where it came from."""
    _, bad = split_matrix_lines(read_table(spark, tables_dir, "matrix_lines"))
    return bad


def quarantined_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacency line the component job would reject, with where it came from."""
    _, bad = split_adjacency_lines(read_table(spark, tables_dir, "graph_lines"))
    return bad


# ---------------------------------------------------------------- consolidated cell store


def merge_into_cell_store(spark: SparkSession, lines: DataFrame, store_path: str) -> DataFrame:
    """Merge new valid matrix lines into a consolidated store ``(matrix, i, j, v, lines)``.

    The store keeps a registry of loaded line identities (one small folder per load holding
    only that load's new lines), so lines sent again, in the same or a later load, add nothing;
    values of new lines are added to their cells. Each merge writes the next cells version and
    becomes visible when its commit marker exists; a stopped merge leaves the store unchanged.
    Invalid lines go to a quarantine.
    """
    good, bad = split_matrix_lines(lines)
    cells_base, loaded_base = f"{store_path}/cells", f"{store_path}/loaded"
    versions = committed_versions(spark, cells_base)
    current = versions[-1][0] if versions else -1
    cells = spark.read.parquet(versions[-1][1]) if versions else None
    # lines count as loaded only if their load also committed its cells
    merged_loads = {v for v, _ in versions}
    registry = [path for v, path in committed_versions(spark, loaded_base) if v in merged_loads]
    if registry:
        good = good.join(spark.read.parquet(*registry), MATRIX_LINE_KEY, "left_anti")
    delta = good.groupBy("matrix", "i", "j").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("lines"))
    merged = delta if cells is None else cells.unionByName(delta)
    merged = (merged.groupBy("matrix", "i", "j")
              .agg(F.sum("v").alias("v"), F.sum("lines").alias("lines"))
              .select("matrix", "i", "j", positive_zero(F.col("v")).alias("v"), F.col("lines").cast("bigint")))
    nxt = max(current + 1, *(int(next_version_path(spark, b).rsplit("v=", 1)[1]) for b in (cells_base, loaded_base)))
    good.select(*MATRIX_LINE_KEY).write.mode("errorifexists").parquet(f"{loaded_base}/v={nxt:06d}")
    merged.write.mode("errorifexists").parquet(f"{cells_base}/v={nxt:06d}")
    append_new(spark, bad, f"{store_path}/quarantine", MATRIX_LINE_KEY)
    return spark.read.parquet(f"{cells_base}/v={nxt:06d}")


def upserted_cell_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The consolidated store after merging every matrix line table row."""
    store_path = store_path or work_path(spark, "cell-store")
    return merge_into_cell_store(spark, read_table(spark, tables_dir, "matrix_lines"), store_path)
