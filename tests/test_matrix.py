import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import matrix, rows
from meshwork.operators import matrix as mx
from meshwork.operators import skew

# Small product: operands built to give the saved 4x3 result, including its explicit zero.
SMALL_M = "0,0,175 0,1,45 0,2,-174 1,0,1 1,1,11 2,0,-153 2,1,-23 2,2,152 3,0,-273 3,1,-56 3,2,273"
SMALL_N = "0,0,1 0,1,2 0,2,1 1,0,4 1,1,-1 2,0,2 2,1,2 2,2,1"
SMALL_C = "0,0,7.0 0,1,-43.0 0,2,1.0 1,0,45.0 1,1,-9.0 1,2,1.0 2,0,59.0 2,1,21.0 2,2,-1.0 3,0,49.0 3,1,56.0 3,2,0.0"


def test_small_product_golden(spark):
    got = rows(mx.matmul(matrix(spark, SMALL_M), matrix(spark, SMALL_N)))
    assert got == rows(matrix(spark, SMALL_C))


def test_partial_products_and_sum(spark):
    m, n = matrix(spark, SMALL_M), matrix(spark, SMALL_N)
    terms = mx.partial_products(m, n)
    assert terms.count() == 29
    assert rows(mx.sum_cells(terms)) == rows(matrix(spark, SMALL_C))


@pytest.mark.parametrize("m,n,expected", [
    ("0,0,1 0,0,2", "0,0,4", [(0, 0, 12.0)]),                       # repeated cell acts as its sum
    ("0,0,1 0,1,1", "0,0,2 1,0,-2", [(0, 0, 0.0)]),                 # cancellation keeps the cell
    ("0,0,1", "1,0,1", []),                                          # no shared inner index
    ("3000000000,-1,2", "-1,0,3", [(3000000000, 0, 6.0)]),           # wide and negative indices
    ("0,0,0", "0,0,-1", [(0, 0, 0.0)]),                              # negative zero prints as 0.0
])
def test_product_edge_cases(spark, m, n, expected):
    got = rows(mx.matmul(matrix(spark, m), matrix(spark, n)))
    assert got == expected
    assert all(str(v) != "-0.0" for _, _, v in got)


def _dense(cells, shape):
    out = np.zeros(shape)
    hit = np.zeros(shape, dtype=bool)
    for i, j, v in cells:
        out[i, j] += v
        hit[i, j] = True
    return out, hit


cells_strategy = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 4), st.integers(-3, 3).map(float)),
                          min_size=0, max_size=25)


@settings(max_examples=12, deadline=None)
@given(a=cells_strategy, b=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5), st.integers(-3, 3).map(float)),
                                    min_size=0, max_size=25))
def test_product_matches_numpy(spark, a, b):
    da, ha = _dense(a, (6, 5))
    db, hb = _dense(b, (5, 6))
    expected_v = da @ db
    reached = (ha.astype(int) @ hb.astype(int)) > 0
    expected = sorted((i, j, float(expected_v[i, j]) + 0.0) for i, j in zip(*np.nonzero(reached)))
    ma = spark.createDataFrame(a, "i bigint, j bigint, v double") if a else spark.createDataFrame([], mx.MATRIX_SCHEMA)
    mb = spark.createDataFrame(b, "i bigint, j bigint, v double") if b else spark.createDataFrame([], mx.MATRIX_SCHEMA)
    # a tiny task budget forces the split path for every busy inner index
    got = rows(mx.matmul(ma, mb, rows_per_task=2))
    assert got == expected


def test_grid_join_splits_hot_keys_exactly(spark):
    left = spark.createDataFrame([(1, k) for k in range(40)] + [(2, 0)], "x bigint, a bigint")
    right = spark.createDataFrame([(1, k) for k in range(7)] + [(3, 0)], "x bigint, b bigint")
    lc = left.groupBy("x").count().withColumnRenamed("count", "n")
    rc = right.groupBy("x").count().withColumnRenamed("count", "n")
    hot = skew.hot_keys_two_sided(lc, rc, "x", rows_per_task=10)
    grid = hot.collect()
    assert len(grid) == 1 and grid[0]["_grid_p"] * grid[0]["_grid_q"] >= 28
    joined = skew.grid_join(left, right, "x", hot, "inner")
    assert sorted(map(tuple, joined.select("x", "a", "b").collect())) == \
        sorted((1, a, b) for a in range(40) for b in range(7))
    outer = skew.grid_join(left, right, "x", skew.hot_keys_one_sided(lc, "x", "n", rows_per_task=5), "left")
    assert outer.count() == 40 * 7 + 1


def test_chain_does_not_depend_on_order(spark):
    a = matrix(spark, "0,0,1 0,1,2 1,1,3 2,0,-1")
    b = matrix(spark, "0,0,2 1,0,1 1,1,-1")
    c = matrix(spark, "0,5,1 1,5,2 1,6,0.5")
    chained = rows(mx.matmul_chain(a, b, c))
    assert chained == rows(mx.matmul(mx.matmul(a, b), c)) == rows(mx.matmul(a, mx.matmul(b, c)))


def test_gram_is_symmetric(spark):
    a = matrix(spark, "0,0,1 0,1,2 1,1,3 2,0,-1 2,2,4")
    g = {(i, j): v for i, j, v in rows(mx.gram(a))}
    assert all(g[(j, i)] == v for (i, j), v in g.items())


def test_sort_row_major_is_numeric(spark):
    m = matrix(spark, "10,0,1 2,0,1 2,-1,1")
    assert [(r.i, r.j) for r in mx.sort_row_major(m).collect()] == [(2, -1), (2, 0), (10, 0)]


def test_product_plan_is_partial_aggregate_without_python(spark):
    plan = mx.matmul(matrix(spark, SMALL_M), matrix(spark, SMALL_N))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_and_fanout(spark):
    cells = spark.createDataFrame(
        [("A", 0, 0, 1.0), ("A", 0, 0, -1.0), ("A", 1, 2, None), ("A", 3, 2, 2.0), ("B", 0, 5, 1.0), ("B", 2, 5, 1.0),
         ("B", 2, 6, 1.0)], "matrix string, i bigint, j bigint, v double")
    prof = {r.matrix: r for r in mx.store_profile(cells).collect()}
    a = prof["A"]
    assert (a.entries, a.null_values, a.cells, a.rows_used, a.cols_used, a.zero_cells) == (3, 1, 2, 2, 2, 1)
    fan = mx.top_fanout(mx.stored_matrix(cells, "A"), mx.stored_matrix(cells, "B"), 20).collect()
    assert [(r.rank, r.inner, r.a_entries, r.b_entries, r.terms) for r in fan] == [(1, 0, 2, 1, 2), (2, 2, 1, 2, 2)]


def test_grid_left_join_never_duplicates_left_rows(spark):
    left = spark.createDataFrame([(1, k) for k in range(12)] + [(2, 0)], "x bigint, a bigint")
    right = spark.createDataFrame([(1, k) for k in range(5)], "x bigint, b bigint")
    lc = left.groupBy("x").count().withColumnRenamed("count", "n")
    rc = right.groupBy("x").count().withColumnRenamed("count", "n")
    hot = skew.hot_keys_two_sided(lc, rc, "x", rows_per_task=4)
    joined = skew.grid_join(left, right, "x", hot, "left")
    assert joined.count() == 12 * 5 + 1
    assert joined.filter("x = 2").count() == 1


def test_product_size_estimate_is_within_five_percent(spark, data_root):
    from meshwork.plans import matrix_jobs
    folder = f"{data_root}/sf0.001"
    exact = matrix_jobs.stored_product(spark, folder).count()
    assert abs(matrix_jobs.estimated_product_cells(spark, folder).first()["cells"] - exact) <= 0.05 * exact


def test_product_without_given_cells_moves_lists_instead_of_terms(spark):
    m = matrix(spark, "0,0,2 0,1,3 0,1,1 1,1,-1 2,0,5 2,7,1")
    n = matrix(spark, "0,0,1 0,1,2 0,2,-2 1,1,-1 1,2,1 9,0,1")
    without = spark.createDataFrame([(0, 1), (5, 5)], "i bigint, j bigint")
    expected = rows(mx.matmul(m, n).join(without, ["i", "j"], "left_anti"))
    for rows_per_task in (2, 1000):
        product = mx.matmul(m, n, rows_per_task, without=without)
        assert rows(product) == expected and (0, 2, 0.0) in expected
        # the only exchange above the lists deals them by row: the terms made from them stay where they are
        plan = product._jdf.queryExecution().sparkPlan().toString()
        executed = product._jdf.queryExecution().executedPlan().toString()
        assert "Generate posexplode" in plan and "Exchange" not in executed[:executed.index("Generate posexplode")]


def test_terms_are_spread_over_tasks_by_their_number(spark):
    m = spark.range(900).selectExpr("id DIV 90 AS i", "id % 90 AS j", "1.0D AS v")
    terms = mx.partial_products(m, mx.transpose(m), rows_per_task=500).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in terms) == 9000 and len(terms) > 9 and max(r["count"] for r in terms) < 2000
