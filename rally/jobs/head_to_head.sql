WITH m AS (
    SELECT DISTINCT match_id, tourn_id, tourn_year, winner_id, loser_id FROM match_scores WHERE winner_id <> loser_id
)
SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b, tourn_ground AS surface,
       count(*) AS meetings, count(*) FILTER (winner_id < loser_id) AS wins_a, count(*) FILTER (winner_id > loser_id) AS wins_b
FROM m LEFT JOIN (SELECT DISTINCT tourn_id, tourn_start_year, tourn_ground FROM tournaments) t
    ON m.tourn_id = t.tourn_id AND m.tourn_year = t.tourn_start_year
GROUP BY ALL
