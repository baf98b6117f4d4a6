-- validate_match_scores: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH ids AS (SELECT DISTINCT player_id FROM player_overviews)
SELECT m.match_id,
  CASE WHEN m.winner_id IS NULL OR m.loser_id IS NULL THEN 'missing_player'
       WHEN m.winner_id = m.loser_id THEN 'self_match'
       WHEN m.tourn_id IS NULL OR m.tourn_year IS NULL THEN 'missing_edition'
       WHEN m.winner_id NOT IN (SELECT player_id FROM ids) OR m.loser_id NOT IN (SELECT player_id FROM ids) THEN 'unknown_player'
       WHEN NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.tourn_id = m.tourn_id AND t.tourn_start_year = m.tourn_year)
         THEN 'unknown_edition'
  END AS problem
FROM (SELECT DISTINCT ON (match_id) * FROM match_scores) m
