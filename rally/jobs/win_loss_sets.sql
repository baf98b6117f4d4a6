-- win_loss_sets: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH w AS (SELECT DISTINCT src AS id FROM finals_matches), l AS (SELECT DISTINCT dst AS id FROM finals_matches),
f AS (SELECT p.id, w.id IS NOT NULL AS won_any, l.id IS NOT NULL AS lost_any
      FROM finals_players p LEFT JOIN w ON w.id = p.id LEFT JOIN l ON l.id = p.id)
SELECT id, won_any, lost_any, won_any AND lost_any AS won_and_lost, NOT won_any AS zero_wins,
       NOT lost_any AS zero_losses FROM f
