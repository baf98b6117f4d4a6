-- match_descriptions: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT e.event_id, e.src, e.dst, e.match_type,
       w.name || ' beat ' || l.name || ' in ' || e.match_type AS description
FROM finals_matches e
JOIN finals_players w ON e.src = w.id
JOIN finals_players l ON e.dst = l.id
