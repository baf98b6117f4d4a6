-- validate_listings: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT listing_id, CASE
  WHEN neighbourhood IS NULL OR room_type IS NULL THEN 'no_category'
  WHEN price_num IS NULL THEN 'bad_price'
  WHEN price_num <= 0 THEN 'nonpositive_price'
  WHEN price_num > 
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
 THEN 'price_outlier' END AS problem
FROM (
SELECT l.*, l.id AS listing_id, l.price AS price_text,
  CASE WHEN regexp_matches(trim(regexp_replace(l.price, '[$,]', '', 'g')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(regexp_replace(l.price, '[$,]', '', 'g')) AS DOUBLE) END AS price_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.minimum_nights), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.minimum_nights) AS DOUBLE) END) AS INTEGER) AS nights_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.number_of_reviews), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.number_of_reviews) AS DOUBLE) END) AS INTEGER) AS reviews_num,
  CASE WHEN regexp_matches(trim(l.calculated_host_listings_count), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.calculated_host_listings_count) AS DOUBLE) END AS hosts_num
FROM (SELECT DISTINCT ON (id) * FROM listings) l
) t
