-- season_tournaments: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT DISTINCT t.tourn_name AS tournament FROM tournaments t
WHERE t.tourn_start_year = 2020
  AND EXISTS (SELECT 1 FROM match_scores m WHERE m.tourn_id = t.tourn_id AND m.tourn_year = t.tourn_start_year)
