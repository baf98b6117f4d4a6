-- surface_win_rates: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH e AS (SELECT * FROM (
SELECT m.match_id, m.winner_id AS src, m.loser_id AS dst, t.tourn_name AS tournament, m.tourn_year AS year,
  m.tourn_round AS round, m.tourn_round_order AS round_order, m.match_score AS score, t.tourn_ground,
  CAST(NULL AS DATE) AS start_date, m.tourn_id
FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) m LEFT JOIN tournaments t ON t.tourn_id = m.tourn_id AND t.tourn_start_year = m.tourn_year
) x WHERE tourn_ground IS NOT NULL),
s AS (SELECT src AS player_id, tourn_ground, 1 AS w, 0 AS l FROM e UNION ALL SELECT dst, tourn_ground, 0, 1 FROM e),
a AS (SELECT player_id, tourn_ground, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses
      FROM s WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT *, wins / (wins + losses) AS win_rate FROM a
