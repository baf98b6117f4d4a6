-- cast_listing_numerics: expected answer in DuckDB SQL over the raw tables, registered under their own names.
SELECT listing_id, nights_num AS minimum_nights, reviews_num AS number_of_reviews,
       hosts_num AS calculated_host_listings_count FROM (
SELECT l.*, l.id AS listing_id, l.price AS price_text,
  CASE WHEN regexp_matches(trim(regexp_replace(l.price, '[$,]', '', 'g')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(regexp_replace(l.price, '[$,]', '', 'g')) AS DOUBLE) END AS price_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.minimum_nights), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.minimum_nights) AS DOUBLE) END) AS INTEGER) AS nights_num,
  TRY_CAST(trunc(CASE WHEN regexp_matches(trim(l.number_of_reviews), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.number_of_reviews) AS DOUBLE) END) AS INTEGER) AS reviews_num,
  CASE WHEN regexp_matches(trim(l.calculated_host_listings_count), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(l.calculated_host_listings_count) AS DOUBLE) END AS hosts_num
FROM (SELECT DISTINCT ON (id) * FROM listings) l
) t
