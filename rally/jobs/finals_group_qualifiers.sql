-- finals_group_qualifiers: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH RECURSIVE e AS (
  SELECT event_id, src, dst FROM finals_matches
  WHERE match_type IN ('G1', 'G2')
    AND src IN (SELECT id FROM finals_players) AND dst IN (SELECT id FROM finals_players)),
u AS (SELECT event_id, src, dst FROM e UNION SELECT event_id, dst, src FROM e),
v AS (SELECT DISTINCT event_id, src AS id FROM u),
r(event_id, id, root) AS (
  SELECT event_id, id, id FROM v
  UNION SELECT u.event_id, u.dst, r.root FROM r JOIN u ON u.event_id = r.event_id AND u.src = r.id),
c AS (SELECT event_id, id, min(root) AS component FROM r GROUP BY event_id, id),
w AS (SELECT event_id, src AS id, count(*) AS wins FROM finals_matches WHERE match_type IN ('G1', 'G2') GROUP BY ALL),
m AS (SELECT c.event_id, c.component, c.id, coalesce(w.wins, 0) AS wins FROM c
      LEFT JOIN w ON w.event_id = c.event_id AND w.id = c.id),
k AS (SELECT *, row_number() OVER (PARTITION BY event_id, component ORDER BY wins DESC, id) AS rank FROM m)
SELECT k.event_id, k.component, CAST(k.rank AS INTEGER) AS rank, k.id, p.name, CAST(k.wins AS BIGINT) AS wins
FROM k JOIN finals_players p ON p.id = k.id WHERE k.rank <= 2
