-- baseline_price_error: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH s AS (
SELECT c.*, CASE WHEN (('0x' || substr(md5(CAST(listing_id AS VARCHAR)), 1, 8))::UBIGINT % 10) IN (0, 1)
                 THEN 'test' ELSE 'train' END AS fold
FROM (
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

) c
),
nb AS (SELECT neighbourhood, avg(log_price) AS m FROM s WHERE fold = 'train' GROUP BY ALL),
p AS (SELECT s.*, coalesce(nb.m, (SELECT avg(log_price) FROM s WHERE fold = 'train')) AS prediction
      FROM s LEFT JOIN nb ON nb.neighbourhood = s.neighbourhood WHERE s.fold = 'test')
SELECT count(*) AS test_rows, sqrt(avg(pow(log_price - prediction, 2))) AS rmse_log,
  sqrt(avg(pow(price - exp(prediction), 2))) AS rmse_price, avg(abs(price - exp(prediction))) AS mae_price
FROM p
