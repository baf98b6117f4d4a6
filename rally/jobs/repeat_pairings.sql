-- repeat_pairings: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT event_id, src, dst, count(*) AS meetings FROM finals_matches GROUP BY ALL HAVING count(*) > 1
