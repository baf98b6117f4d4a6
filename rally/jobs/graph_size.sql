-- graph_size: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT (SELECT count(DISTINCT player_id) FROM player_overviews) AS vertices,
       (SELECT count(DISTINCT match_id) FROM match_scores) AS edges
