"""The split paths on the real skewed tables: small task budgets must not change any result."""

import os

from pyspark.sql import functions as F

from helpers import rows
from meshwork.operators import graph as g
from meshwork.operators import matrix as mx
from meshwork.plans import follow_jobs as fj


def test_hot_inner_index_split_is_exact(spark, data_root):
    cells = spark.read.parquet(os.path.join(data_root, "sf0.01", "matrix_cells.parquet"))
    a, b = mx.stored_matrix(cells, "A"), mx.stored_matrix(cells, "B")
    hot = mx.inner_fanout(a, b).orderBy(F.col("terms").desc()).first()
    budget = max(1, hot["terms"] // 7)
    assert rows(mx.matmul(a, b, rows_per_task=budget)) == rows(mx.matmul(a, b))


def test_celebrity_split_is_exact(spark, data_root):
    arcs = spark.read.parquet(os.path.join(data_root, "sf0.01", "arcs.parquet"))
    follows = fj.follow_rows(arcs)
    users = fj.follow_users(arcs)
    plain = rows(g.connected_components(follows, users))
    assert rows(g.connected_components(follows, users, rows_per_task=50)) == plain
    both = follows.unionByName(follows.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    assert rows(g.propagate_labels(both, users, 5, rows_per_task=50)) == rows(g.propagate_labels(both, users, 5))
