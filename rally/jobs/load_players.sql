-- load_players: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT player_id AS id, first_name || ' ' || last_name AS name,
  CASE WHEN regexp_full_match(birthdate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
       THEN CAST(try_strptime(birthdate, '%Y.%m.%d') AS DATE) END AS birthdate,
  birthplace, handedness
FROM (SELECT DISTINCT ON (player_id) * FROM player_overviews) p
