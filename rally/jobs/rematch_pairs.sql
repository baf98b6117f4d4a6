-- rematch_pairs: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH m AS (SELECT * FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) x WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_id <> loser_id)
SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b, count(*) AS meetings,
  CAST(sum(CASE WHEN winner_id < loser_id THEN 1 ELSE 0 END) AS BIGINT) AS wins_a,
  CAST(sum(CASE WHEN winner_id > loser_id THEN 1 ELSE 0 END) AS BIGINT) AS wins_b
FROM m GROUP BY ALL HAVING count(*) >= 2
