-- finals_components: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH RECURSIVE e AS (
  SELECT src, dst FROM finals_matches
  WHERE src IN (SELECT id FROM finals_players) AND dst IN (SELECT id FROM finals_players)),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
r(id, root) AS (SELECT id, id FROM finals_players UNION SELECT u.dst, r.root FROM r JOIN u ON u.src = r.id)
SELECT id, min(root) AS component FROM r GROUP BY id
