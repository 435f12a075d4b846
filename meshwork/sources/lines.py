"""Matrix and adjacency text lines: reading, validating, parsing, quarantining.

Lines arrive either as text files or as a line table ``(<part>, file, line_no, line)`` where a
repeated ``(<part>, file, line_no)`` is a re-sent copy of one line. Every reader here works on
either form through a ``lines`` DataFrame with at least ``file``, ``line_no`` and ``line``.

Two policies for a malformed line:

* strict (the file-to-file jobs): the job fails before writing anything, naming the first bad
  line by file and line number;
* quarantine (the loading jobs): the line is set aside with where it came from, and the good
  lines load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.text import adjacency_ids, matrix_entry
from meshwork.operators.iterate import Stager

MATRIX_LINE_KEY = ["matrix", "file", "line_no"]
ADJACENCY_LINE_KEY = ["dataset", "file", "line_no"]


class InvalidLineError(ValueError):
    """A line does not fit its text format."""


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file, line_no, line)``; text files carry no line numbers."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def distinct_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """One row per line identity: re-sent copies of a line count once."""
    return lines.dropDuplicates(key)


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_entry``: the parsed ``struct<i, j, v>``, or null for a malformed line."""
    return lines.withColumn("_entry", matrix_entry(F.col("line")))


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_ids``: every integer of the line, or null for a malformed line."""
    return lines.withColumn("_ids", adjacency_ids(F.col("line")))


def _stored_parse(parsed: DataFrame, *columns: str) -> DataFrame:
    """Parsed lines written once and read back, so that later steps don't parse again.

    ``columns`` are kept; the first is null for a malformed line, and the first such line (by
    file, line number) raises ``InvalidLineError``.
    """
    bad = F.col(columns[0]).isNull()
    where = [F.when(bad, F.col(c)).alias(c) for c in ("file", "line_no", "line")]
    stored, found = Stager(parsed.sparkSession, "parsed-lines").stage_observed(
        parsed.select(*columns, *where), "lines", pinned=True, malformed=F.count_if(bad))
    if found["malformed"]:
        _first_invalid(stored, columns[0])
    return stored.select(*columns)


def stored_operands(m_lines: DataFrame, n_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries ``(i, j, v)`` of two matrices, parsed once; a malformed line in either raises."""
    lines = [part.select("file", "line_no", "line", F.lit(side).alias("_side"))
             for side, part in enumerate((m_lines, n_lines))]
    stored = _stored_parse(parse_matrix_lines(lines[0].unionByName(lines[1])), "_entry", "_side")
    m, n = (stored.filter(F.col("_side") == side).select("_entry.i", "_entry.j", "_entry.v") for side in (0, 1))
    return m, n


def stored_adjacency(lines: DataFrame) -> DataFrame:
    """Adjacency ``(id, neighbors)`` of lines, parsed once; a malformed line raises."""
    return _adjacency(_stored_parse(parse_adjacency_lines(lines), "_ids"))


def _line_number(spark: SparkSession, file: str, line: str) -> int:
    """Number of the first such line in a text file, which is read by itself."""
    rows = spark.read.text(file).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    blocks = rows.groupBy("block").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("value") == line, F.col("at"))).alias("found")).orderBy("block").collect()
    before = 0
    for block in blocks:
        if block["found"] is not None:
            return before + block["found"] - block["first"] + 1
        before += block["lines"]
    raise InvalidLineError(f"line not found in {file}: {line!r}")


def _first_invalid(parsed: DataFrame, flag: str) -> None:
    bad = (parsed.filter(F.col(flag).isNull())
           .select("file", "line_no", "line")
           .orderBy("file", "line_no")
           .limit(1).collect())
    if bad:
        row = bad[0]
        number = row["line_no"] or _line_number(parsed.sparkSession, row["file"], row["line"])
        where = f"{row['file']}:{number}"
        raise InvalidLineError(f"invalid line at {where}: {row['line']!r}")


def matrix_from_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Entries ``(i, j, v)`` of matrix lines.

    With ``strict`` the first malformed line (by file, line number) raises
    ``InvalidLineError`` before any output exists; otherwise malformed lines are skipped.
    """
    parsed = parse_matrix_lines(lines)
    if strict:
        _first_invalid(parsed, "_entry")
    return parsed.filter(F.col("_entry").isNotNull()).select("_entry.i", "_entry.j", "_entry.v")


def _adjacency(parsed: DataFrame) -> DataFrame:
    return parsed.select(F.col("_ids")[0].alias("id"), F.slice("_ids", 2, F.size("_ids")).alias("neighbors"))


def adjacency_from_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Adjacency ``(id, neighbors)`` of adjacency lines; one row per line.

    ``neighbors`` keeps line order, repeats and self-references, and is empty for a line
    holding only an id.
    """
    parsed = parse_adjacency_lines(lines)
    if strict:
        _first_invalid(parsed, "_ids")
    return _adjacency(parsed.filter(F.col("_ids").isNotNull()))


def read_matrix(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Matrix text files ``i,j,v`` at ``path`` as ``(i, j, v)``."""
    return matrix_from_lines(text_lines(spark, path), strict)


def read_adjacency(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Adjacency text files ``id,n1,n2,...`` at ``path`` as ``(id, neighbors)``."""
    return adjacency_from_lines(text_lines(spark, path), strict)


def split_matrix_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows) of a matrix line table, copies of a line counted once.

    Typed rows: ``(matrix, file, line_no, i, j, v)``; quarantine: ``(matrix, file, line_no, line)``.
    """
    parsed = parse_matrix_lines(distinct_lines(lines, MATRIX_LINE_KEY))
    good = (parsed.filter(F.col("_entry").isNotNull())
            .select("matrix", "file", "line_no", "_entry.i", "_entry.j", "_entry.v"))
    bad = parsed.filter(F.col("_entry").isNull()).select("matrix", "file", "line_no", "line")
    return good, bad


def split_adjacency_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows) of an adjacency line table, copies of a line counted once.

    Typed rows: ``(dataset, file, line_no, id, neighbors)``; quarantine: ``(dataset, file, line_no, line)``.
    """
    parsed = parse_adjacency_lines(distinct_lines(lines, ADJACENCY_LINE_KEY))
    good = (parsed.filter(F.col("_ids").isNotNull())
            .select("dataset", "file", "line_no",
                    F.col("_ids")[0].alias("id"),
                    F.slice("_ids", 2, F.size("_ids")).alias("neighbors")))
    bad = parsed.filter(F.col("_ids").isNull()).select("dataset", "file", "line_no", "line")
    return good, bad


def valid_adjacency(lines: DataFrame, dataset: str | None = "social") -> DataFrame:
    """Valid lines of one dataset (all when ``dataset`` is None) as ``(dataset, file, line_no, id, neighbors)``."""
    if dataset is not None:
        lines = lines.filter(F.col("dataset") == dataset)
    good, _ = split_adjacency_lines(lines)
    return good
