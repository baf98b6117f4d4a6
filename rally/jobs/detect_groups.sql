-- detect_groups: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH RECURSIVE s AS (
WITH ed AS (SELECT DISTINCT tourn_id, tourn_start_year AS year FROM tournaments WHERE tourn_type = 'Tour Finals'),
m AS (SELECT e.*, coalesce(regexp_matches(e.round, '(?i)(round robin|rr|group)'), false) AS gs
      FROM (
SELECT m.match_id, m.winner_id AS src, m.loser_id AS dst, t.tourn_name AS tournament, m.tourn_year AS year,
  m.tourn_round AS round, m.tourn_round_order AS round_order, m.match_score AS score, t.tourn_ground,
  CAST(NULL AS DATE) AS start_date, m.tourn_id
FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) m LEFT JOIN tournaments t ON t.tourn_id = m.tourn_id AND t.tourn_start_year = m.tourn_year
) e JOIN ed ON ed.tourn_id = e.tourn_id AND ed.year = e.year),
f AS (SELECT tourn_id, year, bool_or(gs) AS has_gs FROM m GROUP BY ALL)
SELECT m.tourn_id, m.year, m.match_id, m.src, m.dst, m.round
FROM m JOIN f ON f.tourn_id = m.tourn_id AND f.year = m.year WHERE m.gs OR NOT f.has_gs
),
v AS (SELECT DISTINCT tourn_id, year, id FROM (
        SELECT tourn_id, year, src AS id FROM s UNION ALL SELECT tourn_id, year, dst FROM s) x
      WHERE id IN (SELECT DISTINCT player_id AS id FROM player_overviews)),
e AS (SELECT tourn_id, year, src, dst FROM s WHERE src IN (SELECT DISTINCT player_id AS id FROM player_overviews) AND dst IN (SELECT DISTINCT player_id AS id FROM player_overviews)),
u AS (SELECT tourn_id, year, src, dst FROM e UNION SELECT tourn_id, year, dst, src FROM e),
r(tourn_id, year, id, root) AS (
  SELECT tourn_id, year, id, id FROM v
  UNION SELECT u.tourn_id, u.year, u.dst, r.root FROM r
  JOIN u ON u.tourn_id = r.tourn_id AND u.year = r.year AND u.src = r.id),
c AS (SELECT tourn_id, year, id, min(root) AS component FROM r GROUP BY ALL)

SELECT c.tourn_id, c.year, c.id, p.name, c.component FROM c JOIN (
SELECT player_id AS id, first_name || ' ' || last_name AS name,
  CASE WHEN regexp_full_match(birthdate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
       THEN CAST(try_strptime(birthdate, '%Y.%m.%d') AS DATE) END AS birthdate,
  birthplace, handedness
FROM (SELECT DISTINCT ON (player_id) * FROM player_overviews) p
) p ON p.id = c.id
