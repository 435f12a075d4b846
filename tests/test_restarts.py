"""Jobs started again after a stop give the rows of an uninterrupted run."""

import os

import pytest

from meshwork.operators import graph as g
from meshwork.operators import skew
from meshwork.plans import follow_jobs, graph_jobs, load_jobs, matrix_jobs
from meshwork.sources.lines import InvalidLineError, read_adjacency

M = "matrix string, file string, line_no long, line string"
G = "dataset string, file string, line_no long, line string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def leave_unfinished_write(folder):
    """What Spark leaves in a folder when a job stops before its commit."""
    os.makedirs(f"{folder}/_temporary/0")


def matrix_lines(spark, *lines, matrix="M", first=1):
    return spark.createDataFrame([(matrix, "f", k, x) for k, x in enumerate(lines, first)], M)


def test_product_ignores_an_unfinished_result(spark, scratch):
    m, n = matrix_lines(spark, "1,1,2", "2,1,3"), matrix_lines(spark, "1,5,4")
    leave_unfinished_write(f"{scratch}/out")
    for _ in range(2):
        got = matrix_jobs.multiply_lines_resumable(spark, m, n, f"{scratch}/staging", f"{scratch}/out")
        assert rows(got) == [(1, 5, 8.0), (2, 5, 12.0)]
    # another job's result is not taken for this one's
    other = matrix_jobs.multiply_lines_resumable(spark, n, n, f"{scratch}/other", f"{scratch}/out")
    assert rows(other) == []


def test_report_ignores_an_unfinished_result(spark, scratch):
    lines = spark.createDataFrame([("social", "f", 1, "1,2"), ("social", "f", 2, "2,1"), ("social", "f", 3, "7")], G)
    leave_unfinished_write(f"{scratch}/out")
    got = graph_jobs.resumable_five_round_report(spark, lines, f"{scratch}/staging", f"{scratch}/out")
    assert rows(got) == [(1, 2), (7, 1)]


def test_load_after_a_stopped_first_load(spark, scratch):
    leave_unfinished_write(f"{scratch}/table")
    leave_unfinished_write(f"{scratch}/quarantine")
    lines = matrix_lines(spark, "1,1,2", "nonsense")
    for _ in range(2):
        loaded = load_jobs.load_matrix_lines(spark, lines, f"{scratch}/table", f"{scratch}/quarantine")
        assert loaded.count() == 1
        assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_store_keeps_lines_of_a_load_that_stopped_half_way(spark, scratch):
    a, b = matrix_lines(spark, "1,1,2"), matrix_lines(spark, "1,1,5", first=2)
    # load A stopped after it had noted its lines and before it wrote its cells
    a.select("matrix", "file", "line_no").write.parquet(f"{scratch}/loaded/v=000000")
    load_jobs.merge_into_cell_store(spark, b, scratch)
    for _ in range(2):
        store = load_jobs.merge_into_cell_store(spark, a, scratch)
        assert rows(store.select("i", "j", "v", "lines")) == [(1, 1, 7.0, 2)]


def test_merging_lines_again_leaves_the_quarantine(spark, scratch):
    lines = spark.createDataFrame([("upload", "f", 1, "1,2"), ("upload", "f", 2, "1;2")], G)
    for _ in range(2):
        graph_jobs.merge_adjacency_into(spark, lines, f"{scratch}/table", f"{scratch}/quarantine")
        assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_invalid_line_of_a_text_file_is_named(spark, scratch):
    with open(f"{scratch}/a.txt", "w") as f:
        f.write("1,2\n2,1\n3,x\n4\n")
    with pytest.raises(InvalidLineError, match=r"a\.txt:3: '3,x'"):
        read_adjacency(spark, f"{scratch}/a.txt")


def test_pagerank_raises_when_it_does_not_settle(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    with pytest.raises(g.NotConvergedError):
        follow_jobs.pagerank(pairs, g.arc_vertices(pairs), max_iter=2)


def test_hot_keys_are_fewer_than_partitions(spark):
    counts = spark.createDataFrame([(k, 100) for k in range(50)] + [(99, 5000)], "k long, n long")
    assert [r["k"] for r in skew.hot_keys_one_sided(counts, "k", "n", rows_per_task=10).collect()] == [99]


def test_single_rounds_by_hand(spark, scratch):
    lines = [("social", "f", 1, "1,2,2"), ("social", "f", 2, "3,1,3"), ("social", "f", 3, "4"), ("upload", "f", 1, "9,8")]
    spark.createDataFrame(lines, G).write.parquet(f"{scratch}/graph_lines.parquet")
    assert rows(graph_jobs.first_round_labels(spark, scratch)) == [(1, 1), (2, 1), (3, 3), (4, 4)]
    assert rows(graph_jobs.second_round_messages(spark, scratch)) == [(1, 3), (2, 1), (2, 1), (3, 3)]
