-- neighbourhood_price_stats: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH c AS (
SELECT listing_id, CAST(host_id AS VARCHAR) || '_' || CAST(id AS VARCHAR) AS id, name, host_name, neighbourhood,
  latitude, longitude, room_type, price_num AS price,
  CASE WHEN nights_num > 365 THEN 365 ELSE nights_num END AS minimum_nights,
  reviews_num AS number_of_reviews, last_review, reviews_per_month,
  CASE WHEN hosts_num > 100 THEN 100.0 ELSE hosts_num END AS calculated_host_listings_count,
  availability_365, ln(price_num) AS log_price
FROM (SELECT * FROM (
SELECT l.*, l.id AS listing_id, l.price AS price_text,
  CASE WHEN regexp_matches(trim(regexp_replace(l.price, '[$,]', '', 'g')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(regexp_replace(l.price, '[$,]', '', 'g')) AS DOUBLE) END AS price_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.minimum_nights), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.minimum_nights) AS DOUBLE) END) AS INTEGER) AS nights_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.number_of_reviews), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.number_of_reviews) AS DOUBLE) END) AS INTEGER) AS reviews_num,
  CASE WHEN regexp_matches(trim(l.calculated_host_listings_count), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.calculated_host_listings_count) AS DOUBLE) END AS hosts_num
FROM (SELECT DISTINCT ON (id) * FROM listings) l
) t WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price_num IS NOT NULL) c WHERE price_num > 0 AND price_num <= 
(SELECT min(v) FROM (SELECT v, sum(c) OVER (ORDER BY v) AS cum FROM
   (SELECT price_num AS v, count(*) AS c FROM (SELECT * FROM (
SELECT l.*, l.id AS listing_id, l.price AS price_text,
  CASE WHEN regexp_matches(trim(regexp_replace(l.price, '[$,]', '', 'g')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(regexp_replace(l.price, '[$,]', '', 'g')) AS DOUBLE) END AS price_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.minimum_nights), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.minimum_nights) AS DOUBLE) END) AS INTEGER) AS nights_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.number_of_reviews), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.number_of_reviews) AS DOUBLE) END) AS INTEGER) AS reviews_num,
  CASE WHEN regexp_matches(trim(l.calculated_host_listings_count), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.calculated_host_listings_count) AS DOUBLE) END AS hosts_num
FROM (SELECT DISTINCT ON (id) * FROM listings) l
) t WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price_num IS NOT NULL) p GROUP BY 1) g) x
 WHERE cum >= 0.95 * (SELECT count(*) FROM (SELECT * FROM (
SELECT l.*, l.id AS listing_id, l.price AS price_text,
  CASE WHEN regexp_matches(trim(regexp_replace(l.price, '[$,]', '', 'g')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(regexp_replace(l.price, '[$,]', '', 'g')) AS DOUBLE) END AS price_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.minimum_nights), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.minimum_nights) AS DOUBLE) END) AS INTEGER) AS nights_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.number_of_reviews), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.number_of_reviews) AS DOUBLE) END) AS INTEGER) AS reviews_num,
  CASE WHEN regexp_matches(trim(l.calculated_host_listings_count), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.calculated_host_listings_count) AS DOUBLE) END AS hosts_num
FROM (SELECT DISTINCT ON (id) * FROM listings) l
) t WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL AND price_num IS NOT NULL) q))

),
g AS (SELECT neighbourhood, room_type, count(*) AS listings, avg(price) AS mean_price FROM c GROUP BY ALL),
v AS (SELECT neighbourhood, room_type, price, count(*) AS n FROM c GROUP BY ALL),
cum AS (SELECT v.*, sum(n) OVER (PARTITION BY neighbourhood, room_type ORDER BY price) AS cum FROM v),
med AS (SELECT cum.neighbourhood, cum.room_type, min(cum.price) AS median_price FROM cum
        JOIN g ON g.neighbourhood = cum.neighbourhood AND g.room_type = cum.room_type
        WHERE cum.cum >= 0.5 * g.listings GROUP BY ALL)
SELECT g.neighbourhood, g.room_type, g.listings, g.mean_price, med.median_price FROM g
JOIN med ON med.neighbourhood = g.neighbourhood AND med.room_type = g.room_type
