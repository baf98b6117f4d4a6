-- top_influence: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH RECURSIVE e AS (
  SELECT event_id, dst AS src, src AS dst FROM finals_matches
  WHERE src IN (SELECT id FROM finals_players) AND dst IN (SELECT id FROM finals_players)),
v AS (SELECT DISTINCT event_id, id FROM (
        SELECT event_id, src AS id FROM finals_matches UNION ALL SELECT event_id, dst FROM finals_matches) x
      WHERE id IN (SELECT id FROM finals_players)),
w AS (SELECT event_id, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY event_id, src) AS share FROM e),
d(event_id, id, delta, step) AS (
  SELECT event_id, id, 0.15::DOUBLE, 0 FROM v
  UNION ALL
  SELECT w.event_id, w.dst, 0.85 * sum(d.delta * w.share), any_value(d.step) + 1
  FROM d JOIN w ON w.event_id = d.event_id AND w.src = d.id WHERE d.delta > 0.001 GROUP BY w.event_id, w.dst),
r AS (SELECT event_id, id, sum(delta) AS total FROM d GROUP BY event_id, id),
s AS (SELECT event_id, id, total * count(*) OVER (PARTITION BY event_id) / sum(total) OVER (PARTITION BY event_id) AS pagerank FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY round(pagerank, 9) DESC, id) AS rank FROM s)
SELECT k.event_id, CAST(k.rank AS INTEGER) AS rank, k.id, p.name, k.pagerank
FROM k JOIN finals_players p ON p.id = k.id WHERE k.rank <= 3
