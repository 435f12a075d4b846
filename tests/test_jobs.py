import os

import pytest
from pyspark.sql import functions as F

from helpers import line_table, matrix, rows, text_files_in_order
from meshwork.operators import graph as g
from meshwork.plans import graph_jobs, load_jobs, matrix_jobs, stages
from meshwork.sources import lines as src
from meshwork.sources import sinks
from test_matrix import SMALL_C, SMALL_M, SMALL_N


def _lines(text):
    return [c for c in text.split()]


def test_sorted_sink_orders_across_part_files(spark, scratch):
    cells = matrix(spark, "10,0,1 2,0,2.5 2,-1,0 1,5,-43 1,4,1e7").repartition(3)
    out = os.path.join(scratch, "sorted")
    sinks.write_matrix(cells, out)
    assert text_files_in_order(out) == ["1 , 4\t,1.0E7", "1 , 5\t,-43.0", "2 , -1\t,0.0", "2 , 0\t,2.5", "10 , 0\t,1.0"]
    with pytest.raises(Exception):
        sinks.write_matrix(cells, out)


def test_tuple_and_size_sinks(spark, scratch):
    sinks.write_matrix_tuples(matrix(spark, "0,1,-43 2,3,0"), os.path.join(scratch, "t"))
    assert sorted(text_files_in_order(os.path.join(scratch, "t"))) == ["(0,1,-43.0)", "(2,3,0.0)"]
    sizes = spark.createDataFrame([(10, 1), (2, 5), (0, 92983)], "component bigint, size bigint")
    sinks.write_component_sizes(sizes, os.path.join(scratch, "s"), single_file=True)
    assert text_files_in_order(os.path.join(scratch, "s")) == ["0\t,92983", "2\t,5", "10\t,1"]


def test_product_file_job_golden_and_round_trip(spark, scratch):
    m_dir, n_dir, out = (os.path.join(scratch, x) for x in ("m", "n", "out"))
    spark.createDataFrame([(x,) for x in _lines(SMALL_M)], "value string").coalesce(1).write.text(m_dir)
    spark.createDataFrame([(x,) for x in _lines(SMALL_N)], "value string").coalesce(1).write.text(n_dir)
    matrix_jobs.multiply_files(spark, m_dir, n_dir, out, single_file=True)
    written = text_files_in_order(out)
    assert written[:2] == ["0 , 0\t,7.0", "0 , 1\t,-43.0"] and written[-1] == "3 , 2\t,0.0"
    # the sorted output reads back as matrix input (white space around fields is accepted)
    assert rows(src.read_matrix(spark, out)) == rows(matrix(spark, SMALL_C))


def test_invalid_line_fails_before_writing(spark, scratch):
    m = line_table(spark, ["0,0,1", "0,1", "1,1,2"])
    n = line_table(spark, ["0,0,1"], name="N")
    out = os.path.join(scratch, "out")
    with pytest.raises(src.InvalidLineError, match="f.txt:2"):
        matrix_jobs.multiply_lines(m, n, out)
    assert not os.path.exists(out)


def test_resumable_product_reuses_complete_stage_and_ignores_partial(spark, scratch):
    m = line_table(spark, _lines(SMALL_M))
    n = line_table(spark, _lines(SMALL_N), name="N")
    staging = os.path.join(scratch, "staging")
    # a stopped attempt: folder without its completion marker
    os.makedirs(os.path.join(staging, "terms-stopped"))
    spark.createDataFrame([(9, 9, 1e9)], "i bigint, j bigint, v double").write.parquet(
        os.path.join(staging, "terms-stopped", "data"))
    first = matrix_jobs.stage_partial_products(spark, m, n, staging)
    assert first != os.path.join(staging, "terms-stopped")
    got = matrix_jobs.multiply_lines_resumable(spark, m, n, staging, os.path.join(scratch, "out"))
    assert rows(got) == rows(matrix(spark, SMALL_C))
    again = matrix_jobs.multiply_lines_resumable(spark, m, n, staging, os.path.join(scratch, "out2"))
    assert rows(again) == rows(got)
    complete = [d for d in os.listdir(staging) if os.path.exists(os.path.join(staging, d, stages.STAGE_MARKER))]
    assert len(complete) == 1


def test_component_report_and_resume(spark, scratch):
    lines = line_table(spark, "0,8,9 1,2,3,4,5,6,7 2,1 3,1 4,1 5,1 6,1 7,1 8,0,9 9,0,8".split(),
                       part="dataset", name="social")
    out = os.path.join(scratch, "report")
    assert rows(graph_jobs.component_report(spark, lines, out, rounds=5)) == [(0, 3), (1, 7)]
    assert text_files_in_order(out) == ["0\t,3", "1\t,7"]
    with pytest.raises(FileExistsError):
        graph_jobs.component_report(spark, lines, out, rounds=5)
    staging = os.path.join(scratch, "staging")
    path = " ".join(f"{k},{k + 1}" for k in range(9)).split()
    plines = line_table(spark, path, part="dataset", name="social")
    # stop after round 2: run two rounds of snapshots by hand, then resume
    graph_jobs.resumable_five_round_report(spark, plines, staging, os.path.join(scratch, "r2"), rounds=2)
    resumed = graph_jobs.resumable_five_round_report(spark, plines, staging, os.path.join(scratch, "r5"))
    fresh = graph_jobs.component_report(spark, plines, os.path.join(scratch, "fresh"), rounds=5)
    assert rows(resumed) == rows(fresh) == [(0, 6), (1, 1), (2, 1), (3, 1), (4, 1)]


def test_bad_graph_line_fails_report(spark, scratch):
    lines = line_table(spark, ["0,1", "1,,2"], part="dataset", name="social")
    with pytest.raises(src.InvalidLineError):
        graph_jobs.component_report(spark, lines, os.path.join(scratch, "out"), rounds=None)


def test_loads_are_idempotent_and_quarantine(spark, scratch):
    lines = line_table(spark, ["0,1,2", "0,1", "x,y,z", "3 , 4\t,-0.0"]).unionByName(
        line_table(spark, ["0,1,2"]))  # a re-sent copy of line 1
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    load_jobs.load_matrix_lines(spark, lines, table, quarantine)
    got = load_jobs.load_matrix_lines(spark, lines, table, quarantine)
    assert rows(got.select("line_no", "i", "j", "v")) == [(1, 0, 1, 2.0), (4, 3, 4, 0.0)]
    assert rows(spark.read.parquet(quarantine).select("line_no")) == [(2,), (3,)]


def test_cell_store_counts_resent_lines_once(spark, scratch):
    store = os.path.join(scratch, "store")
    first = line_table(spark, ["0,0,1", "0,0,2", "1,1,5"])
    load_jobs.merge_into_cell_store(spark, first, store)
    second = line_table(spark, ["0,0,2", "2,2,1"], file="g.txt").unionByName(first)
    got = load_jobs.merge_into_cell_store(spark, second, store)
    assert rows(got.select("i", "j", "v", "lines")) == [(0, 0, 5.0, 3), (1, 1, 5.0, 1), (2, 2, 1.0, 1)]


def test_merge_adjacency_in_any_split(spark, scratch):
    a = line_table(spark, ["1,3,2", "2,1", "bad,line"], part="dataset", name="social")
    b = line_table(spark, ["1,2,1", "4"], part="dataset", name="social", file="g.txt")
    whole = graph_jobs.merge_adjacency(None, a.unionByName(b))
    table = os.path.join(scratch, "adj")
    graph_jobs.merge_adjacency_into(spark, b, table, os.path.join(scratch, "q"))
    split = graph_jobs.merge_adjacency_into(spark, a, table, os.path.join(scratch, "q"))
    again = graph_jobs.merge_adjacency_into(spark, a, table, os.path.join(scratch, "q"))
    expected = [("social", 1, [1, 2, 3]), ("social", 2, [1]), ("social", 4, [])]
    assert rows(whole) == rows(split) == rows(again) == expected


def test_command_line_jobs(spark, scratch):
    from meshwork import cli
    m_dir, n_dir, g_dir = (os.path.join(scratch, x) for x in ("m", "n", "g"))
    spark.createDataFrame([(x,) for x in _lines(SMALL_M)], "value string").write.text(m_dir)
    spark.createDataFrame([(x,) for x in _lines(SMALL_N)], "value string").write.text(n_dir)
    graph = "0,8,9 1,2,3,4,5,6,7 2,1 3,1 4,1 5,1 6,1 7,1 8,0,9 9,0,8".split()
    spark.createDataFrame([(x,) for x in graph], "value string").write.text(g_dir)
    assert cli.main(["multiply", m_dir, n_dir, os.path.join(scratch, "p"), "--single-file"]) == 0
    assert text_files_in_order(os.path.join(scratch, "p"))[1] == "0 , 1\t,-43.0"
    assert cli.main(["components", g_dir, os.path.join(scratch, "st"), os.path.join(scratch, "c")]) == 0
    assert cli.main(["components", g_dir, os.path.join(scratch, "st5"), os.path.join(scratch, "c5"), "--rounds", "5"]) == 0
    assert text_files_in_order(os.path.join(scratch, "c")) == text_files_in_order(os.path.join(scratch, "c5")) == ["0\t,3", "1\t,7"]


def test_results_do_not_depend_on_order_or_partitions(spark):
    from meshwork.operators import matrix as mx
    m, n = matrix(spark, SMALL_M), matrix(spark, SMALL_N)
    base = rows(mx.matmul(m, n))
    for parts in (1, 3, 7):
        shuffled_m = m.orderBy(F.rand(parts)).repartition(parts)
        shuffled_n = n.orderBy(F.rand(parts + 1)).repartition(parts)
        assert rows(mx.matmul(shuffled_m, shuffled_n)) == base
    edges = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(40, 41), (41, 42)], "src bigint, dst bigint")
    verts = g.arc_vertices(edges)
    expected = rows(g.connected_components(edges, verts))
    assert rows(g.connected_components(edges.orderBy(F.rand(5)).repartition(5), verts.repartition(3))) == expected
