-- repeat_pairings_undirected: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT event_id, least(src, dst) AS player_a, greatest(src, dst) AS player_b, count(*) AS meetings
FROM finals_matches GROUP BY ALL HAVING count(*) > 1
