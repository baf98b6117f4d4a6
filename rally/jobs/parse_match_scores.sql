WITH m AS (SELECT DISTINCT match_id, upper(trim(match_score)) AS s FROM match_scores),
o AS (
    SELECT match_id, s, CASE
        WHEN s IS NULL OR s = '' THEN 'missing' WHEN s = 'W/O' THEN 'walkover'
        WHEN regexp_full_match(s, '([0-9]{2}([0-9]{2})?(\([0-9]{1,3}\))? +)*[0-9]{2}([0-9]{2})?(\([0-9]{1,3}\))?') THEN 'completed'
        WHEN regexp_full_match(s, '([0-9]{2}([0-9]{2})?(\([0-9]{1,3}\))? +)+RET') THEN 'retired' ELSE 'unreadable' END AS outcome
    FROM m
),
x AS (SELECT *, regexp_extract_all(s, '[0-9]+(\([0-9]+\))?') AS parts FROM o)
SELECT match_id, outcome, CASE WHEN outcome = 'walkover' THEN [] WHEN outcome IN ('completed', 'retired') THEN list_transform(parts, lambda p: {
    'won': CAST(left(split_part(p, '(', 1), length(split_part(p, '(', 1)) // 2) AS INT),
    'lost': CAST(right(split_part(p, '(', 1), length(split_part(p, '(', 1)) // 2) AS INT),
    'tiebreak': TRY_CAST(rtrim(split_part(p, '(', 2), ')') AS INT)}) END AS sets
FROM x
