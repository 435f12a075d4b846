"""Expected-result SQL (DuckDB dialect) stating what the matrix jobs return.

Each constant is a complete query over views ``matrix_cells``, ``matrix_lines`` or
``lineitem``; the tests use them to check the Spark jobs on small tables. Adding ``0.0`` to a
sum turns a -0.0 result into +0.0, as the jobs do. The export queries print values with
DuckDB's own double format, which equals the JVM layout for magnitudes in [1e-3, 1e7) and
zero — the range the stored matrices use.
"""

_STORED = """
a AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'A' AND v IS NOT NULL),
b AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'B' AND v IS NOT NULL),
c AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'C' AND v IS NOT NULL),
s AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'S' AND v IS NOT NULL)
"""


def _q(select: str) -> str:
    return "WITH " + _STORED.strip() + "\n" + select.strip()


STORED_PRODUCT_SQL = _q("SELECT a.i, b.j, sum(a.v * b.v) + 0.0 AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j")

CHAIN_PRODUCT_SQL = _q("""
SELECT a.i, c.j, sum(a.v * b.v * c.v) + 0.0 AS v
FROM a JOIN b ON a.j = b.i JOIN c ON b.j = c.i GROUP BY a.i, c.j""")

LINK_CUBE_SQL = _q("""
SELECT s1.i, s3.j, sum(s1.v * s2.v * s3.v) + 0.0 AS v
FROM s s1 JOIN s s2 ON s1.j = s2.i JOIN s s3 ON s2.j = s3.i GROUP BY s1.i, s3.j""")

COLUMN_GRAM_SQL = _q("SELECT x.j AS i, y.j AS j, sum(x.v * y.v) + 0.0 AS v FROM a x JOIN a y ON x.i = y.i GROUP BY x.j, y.j")

CONSOLIDATED_CELLS_SQL = """
SELECT matrix, i, j, sum(v) + 0.0 AS v, count(*) AS entries
FROM matrix_cells WHERE v IS NOT NULL GROUP BY matrix, i, j"""

STORE_PROFILE_SQL = """
WITH cell AS (SELECT matrix, i, j, count(v) AS ne, count(*) AS nr, sum(v) AS total
              FROM matrix_cells GROUP BY matrix, i, j)
SELECT matrix, sum(ne)::BIGINT AS entries, sum(nr - ne)::BIGINT AS null_values,
  count(*) FILTER (WHERE ne > 0) AS cells,
  count(DISTINCT i) FILTER (WHERE ne > 0) AS rows_used, count(DISTINCT j) FILTER (WHERE ne > 0) AS cols_used,
  min(i) FILTER (WHERE ne > 0) AS min_i, max(i) FILTER (WHERE ne > 0) AS max_i,
  min(j) FILTER (WHERE ne > 0) AS min_j, max(j) FILTER (WHERE ne > 0) AS max_j,
  count(*) FILTER (WHERE ne > 0 AND total = 0) AS zero_cells
FROM cell GROUP BY matrix"""

INNER_FANOUT_SQL = _q("""
SELECT (row_number() OVER (ORDER BY x.n * y.n DESC, x.k))::INTEGER AS rank, x.k AS "inner",
       x.n AS a_entries, y.n AS b_entries, x.n * y.n AS terms
FROM (SELECT j AS k, count(*) AS n FROM a GROUP BY j) x
JOIN (SELECT i AS k, count(*) AS n FROM b GROUP BY i) y ON x.k = y.k
ORDER BY x.n * y.n DESC, x.k LIMIT 20""")

CANCELLED_CELLS_SQL = _q("""
SELECT a.i, b.j, count(*) AS terms FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j HAVING sum(a.v * b.v) = 0""")

EXPORT_SORTED_A_SQL = _q("""
SELECT i, j, concat(i, ' , ', j, chr(9), ',', CAST(sum(v) + 0.0 AS VARCHAR)) AS line FROM a GROUP BY i, j""")

EXPORT_TUPLES_B_SQL = _q("""
SELECT i, j, concat('(', i, ',', j, ',', CAST(sum(v) + 0.0 AS VARCHAR), ')') AS line FROM b GROUP BY i, j""")

LINEITEM_PRODUCT_SQL = """
WITH m AS (SELECT l_suppkey AS i, l_partkey AS j, l_quantity AS v FROM lineitem
           WHERE l_returnflag = 'R' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL),
     n AS (SELECT l_partkey AS i, l_suppkey AS j, l_quantity - 25 AS v FROM lineitem
           WHERE l_returnflag = 'A' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL)
SELECT m.i, n.j, sum(m.v * n.v) + 0.0 AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j"""

# Matrix lines: distinct line identities, parsed; a line is valid with at least three fields,
# two 64-bit integers and a decimal number, spaces or tabs around each.
_LINES = """
ml AS (SELECT DISTINCT ON (matrix, file, line_no) matrix, file, line_no, line FROM matrix_lines),
p AS (SELECT matrix, file, line_no, line, string_split(line, ',') AS f FROM ml),
q AS (SELECT *, len(f) >= 3
        AND regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*')
        AND regexp_full_match(f[2], '[ \t]*[+-]?[0-9]+[ \t]*')
        AND regexp_full_match(f[3], '[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AS shape_ok
      FROM p),
r AS (SELECT matrix, file, line_no, line, shape_ok,
        CASE WHEN shape_ok THEN try_cast(regexp_replace(f[1], '[ \t+]', '', 'g') AS BIGINT) END AS i,
        CASE WHEN shape_ok THEN try_cast(regexp_replace(f[2], '[ \t+]', '', 'g') AS BIGINT) END AS j,
        CASE WHEN shape_ok THEN try_cast(trim(f[3], ' \t') AS DOUBLE) + 0.0 END AS v
      FROM q),
good AS (SELECT matrix, file, line_no, i, j, v FROM r WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
bad AS (SELECT matrix, file, line_no, line FROM r WHERE i IS NULL OR j IS NULL OR v IS NULL)
"""


def _l(select: str) -> str:
    return "WITH " + _LINES.strip() + "\n" + select.strip()


INGESTED_MATRIX_LINES_SQL = _l("SELECT matrix, file, line_no, i, j, v FROM good")

QUARANTINED_MATRIX_LINES_SQL = _l("SELECT matrix, file, line_no, line FROM bad")

LINES_PRODUCT_SQL = _l("""
SELECT m.i, n.j, sum(m.v * n.v) + 0.0 AS v
FROM (SELECT i, j, v FROM good WHERE matrix = 'M') m JOIN (SELECT i, j, v FROM good WHERE matrix = 'N') n
ON m.j = n.i GROUP BY m.i, n.j""")

CELL_STORE_SQL = _l("SELECT matrix, i, j, sum(v) + 0.0 AS v, count(*) AS lines FROM good GROUP BY matrix, i, j")
