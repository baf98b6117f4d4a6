-- stage_winners: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT e.event_id, e.match_type, e.src AS id, p.name, e.points
FROM finals_matches e JOIN finals_players p ON p.id = e.src
WHERE e.match_type IN ('S', 'F')
