-- win_loss_record: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH m AS (SELECT DISTINCT ON (match_id) * FROM match_scores),
w AS (SELECT winner_id AS id, count(*) AS n FROM m GROUP BY ALL),
l AS (SELECT loser_id AS id, count(*) AS n FROM m GROUP BY ALL)
SELECT p.id, CAST(coalesce(w.n, 0) AS BIGINT) AS wins, CAST(coalesce(l.n, 0) AS BIGINT) AS losses,
       CAST(coalesce(w.n, 0) + coalesce(l.n, 0) AS BIGINT) AS matches
FROM (SELECT DISTINCT player_id AS id FROM player_overviews) p LEFT JOIN w ON w.id = p.id LEFT JOIN l ON l.id = p.id
