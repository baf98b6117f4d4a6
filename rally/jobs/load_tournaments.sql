-- load_tournaments: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT tourn_id, tourn_name AS tournament, tourn_start_year AS year, tourn_type, tourn_ground,
       CAST(NULL AS DATE) AS start_date
FROM tournaments
