import random

import pytest
from pyspark.sql import functions as F

from helpers import java_double
from meshwork.functions.text import adjacency_ids, double_text, matrix_entry, sorted_matrix_line


def test_double_text_is_shortest_round_trip(spark):
    rnd = random.Random(7)
    values = [7.0, -0.25, 1e7, 9999999.0, 0.001, 0.0009999, 1e23, -1e23, 2e22, 1e-5, 5e-324,
              0.1 + 0.2, 1.5e300, -43.0, 12345678.9, 100.0, float("nan"), float("inf"), -0.0, 0.0]
    values += [rnd.uniform(-1e9, 1e9) for _ in range(200)] + [10 ** rnd.uniform(-12, 30) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", double_text(F.col("v")).alias("s")).collect():
        assert r.s == java_double(r.v), r.v


@pytest.mark.parametrize("line,expected", [
    ("1,2,3", [1, 2, 3]),
    ("1,2,", [1, 2]),
    ("5", [5]),
    (" 8161873114, 7986077904\t, 417280862 ", [8161873114, 7986077904, 417280862]),
    ("-5,+3", [-5, 3]),
    ("1,2,,", None),
    ("1,,2", None),
    ("", None),
    ("   ", None),
    ("1.5,2", None),
    ("7963307382,6322775847x", None),
    ("99999999999999999999,1", None),
    ("1;2;3", None),
    ("# exported 6949403156", None),
])
def test_adjacency_line_validity(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(adjacency_ids(F.col("line")).alias("x")).first().x
    assert got == expected


@pytest.mark.parametrize("line,expected", [
    ("0,1,-2.5", (0, 1, -2.5)),
    ("0,1,2.5,x", (0, 1, 2.5)),
    ("0 , 1\t,-43.0", (0, 1, -43.0)),
    ("77,55,2025.0E-2", (77, 55, 20.25)),
    ("1,2,-0.0", (1, 2, 0.0)),
    ("3000000000,-1,2", (3000000000, -1, 2.0)),
    ("0,1", None),
    ("0,1,", None),
    ("1.5,1,2", None),
    ("", None),
    ("x,y,z", None),
    ("318;0;2.0", None),
    ("221,108,1.0.0", None),
    ("198,321,abc", None),
    ("99999999999999999999,1,1", None),
])
def test_matrix_line_validity(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(matrix_entry(F.col("line")).alias("e")).first().e
    assert (None if got is None else (got.i, got.j, got.v)) == expected
    if got is not None:
        assert str(got.v) != "-0.0"


def test_sorted_line_format(spark):
    df = spark.createDataFrame([(0, 1, -43.0), (3, 2, 0.0), (1, 1, 1e7)], "i bigint, j bigint, v double")
    got = [r.line for r in df.select(sorted_matrix_line(F.col("i"), F.col("j"), F.col("v")).alias("line")).collect()]
    assert got == ["0 , 1\t,-43.0", "3 , 2\t,0.0", "1 , 1\t,1.0E7"]
