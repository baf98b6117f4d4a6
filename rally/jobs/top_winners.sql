-- top_winners: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH s AS (
SELECT e.match_id, e.src, e.dst, e.tournament, e.year FROM (
SELECT m.match_id, m.winner_id AS src, m.loser_id AS dst, t.tourn_name AS tournament, m.tourn_year AS year,
  m.tourn_round AS round, m.tourn_round_order AS round_order, m.match_score AS score, t.tourn_ground,
  CAST(NULL AS DATE) AS start_date, m.tourn_id
FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) m LEFT JOIN tournaments t ON t.tourn_id = m.tourn_id AND t.tourn_start_year = m.tourn_year
) e
WHERE e.tournament IN (SELECT tourn_name FROM tournaments WHERE tourn_start_year = 2020
  AND (contains(tourn_name, 'Grand Slam') OR contains(tourn_name, 'Masters') OR contains(tourn_name, '500')))
),
w AS (SELECT src AS id, count(*) AS wins FROM s WHERE src IN (SELECT DISTINCT player_id AS id FROM player_overviews) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (ORDER BY wins DESC, id) AS rank FROM w)
SELECT CAST(k.rank AS INTEGER) AS rank, k.id, p.name, CAST(k.wins AS BIGINT) AS wins
FROM k JOIN (
SELECT player_id AS id, first_name || ' ' || last_name AS name,
  CASE WHEN regexp_full_match(birthdate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
       THEN CAST(try_strptime(birthdate, '%Y.%m.%d') AS DATE) END AS birthdate,
  birthplace, handedness
FROM (SELECT DISTINCT ON (player_id) * FROM player_overviews) p
) p ON p.id = k.id WHERE k.rank <= 10
