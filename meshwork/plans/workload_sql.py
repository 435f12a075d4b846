"""Expected-result SQL (DuckDB dialect) for the single operators on the order-line workload.

All constants share one prefix over views ``lineitem`` and ``part``: the operands ``m`` and
``n``, their terms and cells, the part graph's vertices and (for the check only) its pairs,
and the labels after each of five rounds.
"""

_WORKLOAD = """
WITH RECURSIVE
m AS (SELECT l_suppkey AS i, l_partkey AS j, l_quantity AS v FROM lineitem
      WHERE l_returnflag = 'R' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL),
n AS (SELECT l_partkey AS i, l_suppkey AS j, l_quantity - 25 AS v FROM lineitem
      WHERE l_returnflag = 'A' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL),
terms AS (SELECT m.i, n.j, m.v * n.v AS v FROM m JOIN n ON m.j = n.i),
cells AS (SELECT i, j, sum(v) + 0.0 AS v FROM terms GROUP BY i, j),
big AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem
        WHERE l_quantity >= 41 AND l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
edges AS (SELECT DISTINCT a.p AS src, b.p AS dst FROM big a JOIN big b ON a.o = b.o AND a.p <> b.p),
verts AS (SELECT p_partkey AS id FROM part UNION SELECT src FROM edges),
hops(id, component, r) AS (
  SELECT id, id, 0 FROM verts
  UNION ALL
  SELECT e.dst, min(h.component), h.r + 1
  FROM hops h JOIN (SELECT src, dst FROM edges UNION ALL SELECT id, id FROM verts) e ON e.src = h.id
  WHERE h.r < 5 GROUP BY e.dst, h.r),
reach(id, component) AS (
  SELECT id, id FROM verts WHERE NOT EXISTS (SELECT 1 FROM edges WHERE src = id AND dst < id)
  UNION
  SELECT e.dst, w.component FROM reach w JOIN edges e ON e.src = w.id WHERE w.component < e.dst),
converged AS (SELECT id, min(component) AS component FROM reach GROUP BY id)
"""


def _q(select: str) -> str:
    return _WORKLOAD + select.strip()


TERMS_SQL = _q("SELECT i, j, v FROM terms")

SUMMED_LEFT_SQL = _q("SELECT i, j, sum(v) + 0.0 AS v FROM m GROUP BY i, j")

SORTED_PRODUCT_SQL = _q("SELECT i, j, v FROM cells")

PRODUCT_LINES_SQL = _q("SELECT concat(i, ' , ', j, chr(9), ',', CAST(v AS VARCHAR)) AS line FROM cells")

PRODUCT_TUPLES_SQL = _q("SELECT concat('(', i, ',', j, ',', CAST(v AS VARCHAR), ')') AS line FROM cells")

INITIAL_LABELS_SQL = _q("SELECT id, id AS component FROM verts")

ROUND_ONE_LABELS_SQL = _q("SELECT id, component FROM hops WHERE r = 1")

ROUND_ONE_SIZES_SQL = _q("SELECT component, count(*) AS size FROM hops WHERE r = 1 GROUP BY component")

FIVE_ROUND_SIZE_LINES_SQL = _q("""
SELECT concat(component, chr(9), ',', count(*)) AS line FROM hops WHERE r = 5 GROUP BY component""")

CONVERGED_SIZE_LINES_SQL = _q("""
SELECT concat(component, chr(9), ',', count(*)) AS line FROM converged GROUP BY component""")
