WITH f AS (
    SELECT tourn_id, tourn_year, count(DISTINCT match_id) AS finals, any_value(winner_id) AS w, any_value(loser_id) AS l
    FROM match_scores WHERE tourn_round_order = 1 GROUP BY ALL
)
SELECT t.tourn_id, t.tourn_start_year AS year, t.tourn_name AS tournament, coalesce(finals, 0) AS finals,
       CASE WHEN finals = 1 THEN w END AS champion, CASE WHEN finals = 1 THEN l END AS runner_up, t.winner_id AS recorded_winner,
       CASE WHEN finals IS NULL THEN 'no_final' WHEN finals > 1 THEN 'several_finals' WHEN w IS NULL OR t.winner_id IS NULL THEN 'unknown'
            WHEN w = t.winner_id THEN 'confirmed' ELSE 'contradicted' END AS status
FROM tournaments t LEFT JOIN f ON t.tourn_id = f.tourn_id AND t.tourn_start_year = f.tourn_year
