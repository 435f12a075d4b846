"""Small helpers shared by the tests."""

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def matrix(spark: SparkSession, text: str) -> DataFrame:
    """A coordinate matrix from 'i,j,v i,j,v ...'."""
    data = []
    for cell in text.split():
        i, j, v = cell.split(",")
        data.append((int(i), int(j), float(v)))
    return spark.createDataFrame(data, "i bigint, j bigint, v double")


def adjacency(spark: SparkSession, text: str) -> DataFrame:
    """Adjacency rows from 'id,n1,n2 id,...'."""
    data = []
    for line in text.split():
        ids = [int(x) for x in line.split(",")]
        data.append((ids[0], ids[1:]))
    return spark.createDataFrame(data, "id bigint, neighbors array<bigint>")


def line_table(spark: SparkSession, lines: list[str], part: str = "matrix", name: str = "M",
               file: str = "f.txt") -> DataFrame:
    data = [(name, file, k + 1, line) for k, line in enumerate(lines)]
    return spark.createDataFrame(data, f"{part} string, file string, line_no bigint, line string")


def text_files_in_order(folder: str) -> list[str]:
    """Lines of the part files of a written text folder, files in name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out.extend(fh.read().splitlines())
    return out


def java_double(v: float) -> str:
    """The JVM's Double.toString layout of the shortest round-trip digits (for checks)."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "0.0"
    from decimal import Decimal
    sign = "-" if v < 0 else ""
    t = Decimal(repr(abs(v))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = len(t.digits) + t.exponent - 1
    if 1e-3 <= abs(v) < 1e7:
        if exp >= 0:
            return sign + digits[:exp + 1].ljust(exp + 1, "0") + "." + (digits[exp + 1:] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def exact_ranks(pairs: list[tuple[int, int]]) -> dict[int, float]:
    """PageRank with damping 0.85 of distinct follows, by solving its equations."""
    ids = sorted({x for p in pairs for x in p})
    idx = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in pairs:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in pairs:
        m[idx[b], idx[a]] += 0.85 / out[idx[a]]
    m += 0.85 * np.outer(np.ones(n), (out == 0).astype(float)) / n
    return dict(zip(ids, np.linalg.solve(np.eye(n) - m, np.full(n, 0.15 / n))))
