"""Expected-result SQL (DuckDB dialect) stating what the adjacency-line jobs return.

Each constant is a complete query over a view ``graph_lines`` (or ``lineitem`` and ``part``)
and is used by the tests to check the Spark jobs on small tables. Recursive CTEs compute the
label fixed points directly; they grow quadratically with component size, so they are meant
for small inputs only.
"""

# Distinct lines, parsed; a line is valid when every field (after dropping one trailing
# comma) is a 64-bit integer with optional spaces or tabs around it.
_LINES = """
gl AS (SELECT DISTINCT ON (dataset, file, line_no) dataset, file, line_no, line FROM graph_lines),
parsed AS (
  SELECT dataset, file, line_no, line,
         list_transform(string_split(regexp_replace(line, ',$', ''), ','),
           lambda x: CASE WHEN regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*')
                     THEN try_cast(regexp_replace(x, '[ \t+]', '', 'g') AS BIGINT) END) AS ids
  FROM gl),
good AS (
  SELECT dataset, file, line_no, ids[1] AS id, ids[2:] AS neighbors
  FROM parsed WHERE list_bool_and(list_transform(ids, lambda x: x IS NOT NULL))),
bad AS (
  SELECT dataset, file, line_no, line
  FROM parsed WHERE NOT list_bool_and(list_transform(ids, lambda x: x IS NOT NULL))),
social AS (SELECT id, neighbors FROM good WHERE dataset = 'social'),
arcs AS (SELECT id AS src, unnest(neighbors) AS dst FROM social),
verts AS (SELECT id FROM social UNION SELECT dst FROM arcs),
links AS (SELECT DISTINCT src, dst FROM arcs WHERE src <> dst),
hops(id, component, r) AS (
  SELECT id, id, 0 FROM verts
  UNION ALL
  SELECT e.dst, min(h.component), h.r + 1
  FROM hops h JOIN (SELECT src, dst FROM links UNION ALL SELECT id, id FROM verts) e ON e.src = h.id
  WHERE h.r < 5 GROUP BY e.dst, h.r),
five AS (SELECT id, component FROM hops WHERE r = 5),
sym AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(id, component) AS (
  SELECT id, id FROM verts WHERE NOT EXISTS (SELECT 1 FROM sym WHERE src = id AND dst < id)
  UNION
  SELECT e.dst, w.component FROM reach w JOIN sym e ON e.src = w.id WHERE w.component < e.dst),
converged AS (SELECT id, min(component) AS component FROM reach GROUP BY id)
"""


def _q(select: str) -> str:
    return "WITH RECURSIVE " + _LINES.strip() + "\n" + select.strip()


LISTED_ARCS_SQL = _q("SELECT src, dst FROM arcs")

FIVE_ROUND_LABELS_SQL = _q("SELECT id, component FROM five")

CONVERGED_LABELS_SQL = _q("SELECT id, component FROM converged")

LABELLED_ADJACENCY_SQL = _q("""
SELECT s.id, list_sort(flatten(list(s.neighbors))) AS neighbors, any_value(f.component) AS component
FROM social s JOIN five f USING (id) GROUP BY s.id""")

ROUND_LIMIT_SPLITS_SQL = _q("""
SELECT f.id, f.component AS five_round, c.component AS converged
FROM five f JOIN converged c USING (id) WHERE f.component <> c.component""")

SYMMETRIC_EDGES_SQL = _q("SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM links")

ONE_WAY_ARCS_SQL = _q("""
SELECT src, dst FROM links l
WHERE NOT EXISTS (SELECT 1 FROM links r WHERE r.src = l.dst AND r.dst = l.src)""")

NEIGHBORS_WITHOUT_LINE_SQL = _q("""
SELECT dst AS id, count(DISTINCT src) AS listed_by FROM arcs
WHERE dst NOT IN (SELECT id FROM social) GROUP BY dst""")

REPEATED_VERTEX_LINES_SQL = _q("""
SELECT dataset, id, count(*) AS lines, sum(len(neighbors))::BIGINT AS listed
FROM good GROUP BY dataset, id HAVING count(*) >= 2""")

ADJACENCY_PROFILE_SQL = _q("""
SELECT d.dataset, d.lines,
  coalesce(v.valid_lines, 0) AS valid_lines, coalesce(x.vertices, 0) AS vertices,
  coalesce(v.arcs, 0) AS arcs, coalesce(v.self_refs, 0) AS self_refs, coalesce(i.isolated, 0) AS isolated
FROM (SELECT dataset, count(*) AS lines FROM gl GROUP BY dataset) d
LEFT JOIN (SELECT dataset, count(*) AS valid_lines, sum(len(neighbors))::BIGINT AS arcs,
                  sum(len(list_filter(neighbors, lambda n: n = id)))::BIGINT AS self_refs
           FROM good GROUP BY dataset) v USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS vertices FROM (
             SELECT dataset, id FROM good UNION SELECT dataset, unnest(neighbors) FROM good) GROUP BY dataset) x
  USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS isolated FROM (
             SELECT dataset, id FROM good GROUP BY dataset, id HAVING max(len(neighbors)) = 0) o
           WHERE NOT EXISTS (SELECT 1 FROM (SELECT dataset, unnest(neighbors) AS n FROM good) l
                             WHERE l.dataset = o.dataset AND l.n = o.id)
           GROUP BY dataset) i USING (dataset)""")

INGESTED_ADJACENCY_SQL = _q("SELECT dataset, file, line_no, id, neighbors FROM good")

QUARANTINED_ADJACENCY_SQL = _q("SELECT dataset, file, line_no, line FROM bad")

MERGED_ADJACENCY_SQL = _q("""
SELECT dataset, id, list_sort(list_distinct(flatten(list(neighbors)))) AS neighbors
FROM good GROUP BY dataset, id""")

FIVE_ROUND_SIZES_SQL = _q("SELECT component, count(*) AS size FROM five GROUP BY component")

CONVERGED_SIZES_SQL = _q("SELECT component, count(*) AS size FROM converged GROUP BY component")

# Part graph: parts linked when one order holds at least 41 of each.
_PARTS = """
WITH RECURSIVE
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
  SELECT e.dst, w.component FROM reach w JOIN edges e ON e.src = w.id WHERE w.component < e.dst)
"""

PART_GRAPH_FIVE_ROUNDS_SQL = _PARTS + "SELECT id, component FROM hops WHERE r = 5"

PART_GRAPH_COMPONENTS_SQL = _PARTS + "SELECT id, min(component) AS component FROM reach GROUP BY id"
