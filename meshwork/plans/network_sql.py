"""Expected-result SQL (DuckDB dialect) stating what the network jobs return.

Each constant is a complete query over a view ``arcs``. Recursive ones visit every pair of users that
are connected, so these are meant for small inputs only.
"""

_LINKS = """
rows_ AS (SELECT src, dst FROM arcs WHERE dst IS NOT NULL),
users AS (SELECT src AS id FROM rows_ UNION SELECT dst FROM rows_),
pairs AS (SELECT DISTINCT src, dst FROM rows_ WHERE src <> dst),
sym AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs)
"""

TRIANGLES_SQL = f"""
WITH {_LINKS.strip()},
found AS (SELECT a.src AS id, count(*) AS triangles
          FROM sym a JOIN sym b ON a.src = b.src AND a.dst < b.dst JOIN sym c ON c.src = a.dst AND c.dst = b.dst
          GROUP BY a.src)
SELECT id AS user_id, coalesce(triangles, 0) AS triangles FROM users LEFT JOIN found USING (id)"""

ADJACENCY_LINES_SQL = f"""
WITH {_LINKS.strip()}
SELECT id AS user_id, concat_ws(',', id::VARCHAR, string_agg(dst::VARCHAR, ',' ORDER BY dst)) AS line
FROM users LEFT JOIN sym ON sym.src = users.id GROUP BY id"""

TWO_HOP_FOLLOWS_SQL = f"""
WITH {_LINKS.strip()}
SELECT a.src AS i, b.dst AS j, count(*)::DOUBLE AS v FROM pairs a JOIN pairs b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM pairs f WHERE f.src = a.src AND f.dst = b.dst)
GROUP BY a.src, b.dst"""

STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS.strip()},
reach(id, found) AS (SELECT id, id FROM users UNION SELECT r.id, p.dst FROM reach r JOIN pairs p ON p.src = r.found)
SELECT a.id AS user_id, min(a.found) AS component FROM reach a JOIN reach b ON b.id = a.found AND b.found = a.id GROUP BY a.id"""


def _components_before(name: str, date: str) -> str:
    return f"""
links_{name} AS (SELECT src, dst FROM arcs WHERE dst IS NOT NULL AND event_time < TIMESTAMPTZ '{date} 00:00:00+00'),
sym_{name} AS (SELECT src, dst FROM links_{name} UNION SELECT dst, src FROM links_{name}),
reach_{name}(id, component) AS (
  SELECT src, src FROM sym_{name} UNION
  SELECT e.dst, w.component FROM reach_{name} w JOIN sym_{name} e ON e.src = w.id WHERE w.component < e.dst),
comp_{name} AS (SELECT id, min(component) AS component FROM reach_{name} GROUP BY id)"""


COMPONENT_CHURN_SQL = f"""
WITH RECURSIVE {_components_before("old", "2026-02-01")},
{_components_before("new", "2026-03-01")}
SELECT o.id AS user_id, o.component AS old_component, n.component AS new_component
FROM comp_old o JOIN comp_new n USING (id) WHERE o.component <> n.component"""
