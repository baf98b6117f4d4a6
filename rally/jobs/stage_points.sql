-- stage_points: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT s.event_id, s.match_type, s.id, p.name, s.points
FROM (SELECT event_id, match_type, src AS id, CAST(sum(points) AS BIGINT) AS points
      FROM finals_matches WHERE match_type IN ('G1', 'G2') GROUP BY ALL) s
JOIN finals_players p ON p.id = s.id
