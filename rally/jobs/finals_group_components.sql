-- finals_group_components: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH RECURSIVE e AS (
  SELECT event_id, src, dst FROM finals_matches
  WHERE match_type IN ('G1', 'G2')
    AND src IN (SELECT id FROM finals_players) AND dst IN (SELECT id FROM finals_players)),
u AS (SELECT event_id, src, dst FROM e UNION SELECT event_id, dst, src FROM e),
v AS (SELECT DISTINCT event_id, src AS id FROM u),
r(event_id, id, root) AS (
  SELECT event_id, id, id FROM v
  UNION SELECT u.event_id, u.dst, r.root FROM r JOIN u ON u.event_id = r.event_id AND u.src = r.id)
SELECT event_id, id, min(root) AS component FROM r GROUP BY event_id, id
