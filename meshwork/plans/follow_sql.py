"""Expected-result SQL (DuckDB dialect) stating what the follow-log jobs return.

Each constant is a complete query over a view ``arcs``; the tests use them to check the
Spark jobs on small tables. The recursive component CTE grows quadratically with component
size, so these are meant for small inputs only.
"""

_FOLLOWS = """
rows_ AS (SELECT src, dst FROM arcs WHERE dst IS NOT NULL),
users AS (SELECT src AS id FROM rows_ UNION SELECT dst FROM rows_),
pairs AS (SELECT DISTINCT src, dst FROM rows_ WHERE src <> dst),
sym AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs),
reach(id, component) AS (
  SELECT id, id FROM users WHERE NOT EXISTS (SELECT 1 FROM sym WHERE src = id AND dst < id)
  UNION
  SELECT e.dst, w.component FROM reach w JOIN sym e ON e.src = w.id WHERE w.component < e.dst),
comp AS (SELECT id, min(component) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component),
hops(id, component, r) AS (
  SELECT id, id, 0 FROM users
  UNION ALL
  SELECT e.dst, min(h.component), h.r + 1
  FROM hops h JOIN (SELECT src, dst FROM sym UNION ALL SELECT id, id FROM users) e ON e.src = h.id
  WHERE h.r < 5 GROUP BY e.dst, h.r),
followers AS (SELECT dst AS user_id, count(*) AS followers FROM pairs GROUP BY dst),
following AS (SELECT src AS user_id, count(*) AS following FROM pairs GROUP BY src)
"""


def _q(select: str) -> str:
    return "WITH RECURSIVE " + _FOLLOWS.strip() + "\n" + select.strip()


DEDUPLICATED_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, src, dst, event_time, ingest_time FROM arcs"""

USER_COMPONENTS_SQL = _q("SELECT id AS user_id, component FROM comp")

COMPONENT_SIZES_SQL = _q("SELECT component, size FROM sizes")

SIZE_HISTOGRAM_SQL = _q("SELECT size, count(*) AS components FROM sizes GROUP BY size")

TOP_COMPONENTS_SQL = _q("""
SELECT (row_number() OVER (ORDER BY size DESC, component))::INTEGER AS rank, component, size
FROM sizes ORDER BY size DESC, component LIMIT 10""")

LARGEST_COMPONENT_SQL = _q("""
SELECT id AS user_id, component FROM comp
WHERE component = (SELECT component FROM sizes ORDER BY size DESC, component LIMIT 1)""")

FIVE_HOP_LABELS_SQL = _q("SELECT id AS user_id, component FROM hops WHERE r = 5")

DEGREES_SQL = _q("""
SELECT u.id AS user_id, coalesce(f.followers, 0) AS followers, coalesce(g.following, 0) AS following
FROM users u LEFT JOIN followers f ON f.user_id = u.id LEFT JOIN following g ON g.user_id = u.id""")

MUTUAL_FOLLOWS_SQL = _q("""
SELECT a.src AS user_a, a.dst AS user_b FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst""")

FOLLOW_MATRIX_SQL = _q("SELECT DISTINCT src AS i, dst AS j, 1.0::DOUBLE AS v FROM rows_")

MOST_FOLLOWED_SQL = _q("""
SELECT (row_number() OVER (ORDER BY followers DESC, user_id))::INTEGER AS rank, user_id, followers
FROM followers ORDER BY followers DESC, user_id LIMIT 100""")

COMPONENTS_AS_OF_SQL = """
WITH RECURSIVE
rows_ AS (SELECT src, dst FROM arcs WHERE dst IS NOT NULL AND event_time IS NOT NULL
          AND event_time < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
users AS (SELECT src AS id FROM rows_ UNION SELECT dst FROM rows_),
pairs AS (SELECT DISTINCT src, dst FROM rows_ WHERE src <> dst),
sym AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs),
reach(id, component) AS (
  SELECT id, id FROM users WHERE NOT EXISTS (SELECT 1 FROM sym WHERE src = id AND dst < id)
  UNION
  SELECT e.dst, w.component FROM reach w JOIN sym e ON e.src = w.id WHERE w.component < e.dst)
SELECT id AS user_id, min(component) AS component FROM reach GROUP BY id"""
