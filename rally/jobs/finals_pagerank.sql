-- finals_pagerank: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH RECURSIVE e AS (
  SELECT dst AS src, src AS dst FROM finals_matches
  WHERE src IN (SELECT id FROM finals_players) AND dst IN (SELECT id FROM finals_players)),
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM e),
d(id, delta, step) AS (
  SELECT id, 0.15::DOUBLE, 0 FROM finals_players
  UNION ALL
  SELECT w.dst, 0.85 * sum(d.delta * w.share), any_value(d.step) + 1
  FROM d JOIN w ON w.src = d.id WHERE d.delta > 1e-10 GROUP BY w.dst),
r AS (SELECT id, sum(delta) AS total FROM d GROUP BY id)
SELECT id, total * count(*) OVER () / sum(total) OVER () AS pagerank FROM r
