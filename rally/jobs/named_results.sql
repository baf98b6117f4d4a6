-- named_results: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT match_id, tournament, year, round, round_order, winner, loser, score FROM (
SELECT e.*, w.name AS winner, l.name AS loser FROM (
SELECT m.match_id, m.winner_id AS src, m.loser_id AS dst, t.tourn_name AS tournament, m.tourn_year AS year,
  m.tourn_round AS round, m.tourn_round_order AS round_order, m.match_score AS score, t.tourn_ground,
  CAST(NULL AS DATE) AS start_date, m.tourn_id
FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) m LEFT JOIN tournaments t ON t.tourn_id = m.tourn_id AND t.tourn_start_year = m.tourn_year
) e
JOIN (
SELECT player_id AS id, first_name || ' ' || last_name AS name,
  CASE WHEN regexp_full_match(birthdate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
       THEN CAST(try_strptime(birthdate, '%Y.%m.%d') AS DATE) END AS birthdate,
  birthplace, handedness
FROM (SELECT DISTINCT ON (player_id) * FROM player_overviews) p
) w ON w.id = e.src JOIN (
SELECT player_id AS id, first_name || ' ' || last_name AS name,
  CASE WHEN regexp_full_match(birthdate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
       THEN CAST(try_strptime(birthdate, '%Y.%m.%d') AS DATE) END AS birthdate,
  birthplace, handedness
FROM (SELECT DISTINCT ON (player_id) * FROM player_overviews) p
) l ON l.id = e.dst
) x
