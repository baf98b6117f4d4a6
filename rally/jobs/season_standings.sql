-- season_standings: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH m AS (SELECT * FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) x WHERE tourn_year IS NOT NULL),
s AS (SELECT tourn_year AS year, winner_id AS player_id, 1 AS w, 0 AS l FROM m
      UNION ALL SELECT tourn_year, loser_id, 0, 1 FROM m)
SELECT year, player_id, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses
FROM s WHERE player_id IS NOT NULL GROUP BY ALL
