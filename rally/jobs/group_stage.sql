-- group_stage: expected answer in DuckDB SQL over the raw tables, registered under their own names.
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
