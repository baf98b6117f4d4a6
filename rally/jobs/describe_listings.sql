-- describe_listings: expected answer in DuckDB SQL over the raw tables, registered under their own names.
WITH r AS (
SELECT CASE WHEN regexp_matches(trim(regexp_replace(price, '[$,]', '', 'g')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DOUBLE) END AS price,
  CAST(TRY_CAST(trunc(CASE WHEN regexp_matches(trim(number_of_reviews), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(number_of_reviews) AS DOUBLE) END) AS INTEGER) AS DOUBLE) AS number_of_reviews, reviews_per_month,
  CAST(availability_365 AS DOUBLE) AS availability_365, CAST(TRY_CAST(trunc(CASE WHEN regexp_matches(trim(minimum_nights), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(minimum_nights) AS DOUBLE) END) AS INTEGER) AS DOUBLE) AS minimum_nights,
  CASE WHEN regexp_matches(trim(calculated_host_listings_count), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(calculated_host_listings_count) AS DOUBLE) END AS calculated_host_listings_count, latitude, longitude
FROM listings
)
SELECT 'price' AS column_name, count(price) AS non_null, avg(price) AS mean, stddev_samp(price) AS stddev, min(price) AS min, max(price) AS max FROM r
UNION ALL SELECT 'number_of_reviews' AS column_name, count(number_of_reviews) AS non_null, avg(number_of_reviews) AS mean, stddev_samp(number_of_reviews) AS stddev, min(number_of_reviews) AS min, max(number_of_reviews) AS max FROM r
UNION ALL SELECT 'reviews_per_month' AS column_name, count(reviews_per_month) AS non_null, avg(reviews_per_month) AS mean, stddev_samp(reviews_per_month) AS stddev, min(reviews_per_month) AS min, max(reviews_per_month) AS max FROM r
UNION ALL SELECT 'availability_365' AS column_name, count(availability_365) AS non_null, avg(availability_365) AS mean, stddev_samp(availability_365) AS stddev, min(availability_365) AS min, max(availability_365) AS max FROM r
UNION ALL SELECT 'minimum_nights' AS column_name, count(minimum_nights) AS non_null, avg(minimum_nights) AS mean, stddev_samp(minimum_nights) AS stddev, min(minimum_nights) AS min, max(minimum_nights) AS max FROM r
UNION ALL SELECT 'calculated_host_listings_count' AS column_name, count(calculated_host_listings_count) AS non_null, avg(calculated_host_listings_count) AS mean, stddev_samp(calculated_host_listings_count) AS stddev, min(calculated_host_listings_count) AS min, max(calculated_host_listings_count) AS max FROM r
UNION ALL SELECT 'latitude' AS column_name, count(latitude) AS non_null, avg(latitude) AS mean, stddev_samp(latitude) AS stddev, min(latitude) AS min, max(latitude) AS max FROM r
UNION ALL SELECT 'longitude' AS column_name, count(longitude) AS non_null, avg(longitude) AS mean, stddev_samp(longitude) AS stddev, min(longitude) AS min, max(longitude) AS max FROM r
