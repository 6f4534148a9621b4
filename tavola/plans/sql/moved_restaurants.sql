-- Restaurants whose valid sightings carry more than one country code, with the latest one.
WITH valid AS (
  SELECT * FROM sightings WHERE cuisines IS NOT NULL AND cuisines <> '' AND lower(trim(cuisines)) <> 'nan' AND restaurant_id IS NOT NULL AND country_code IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY CASE WHEN regexp_full_match(file_date, '[0-9]{8}_[0-9]{6}') AND try_strptime(file_date, '%Y%m%d_%H%M%S') IS NOT NULL THEN file_date END DESC NULLS LAST,
      votes DESC NULLS LAST,
      restaurant_id ASC NULLS LAST, restaurant_name ASC NULLS LAST, country_code ASC NULLS LAST,
      city ASC NULLS LAST, address ASC NULLS LAST, locality ASC NULLS LAST, locality_verbose ASC NULLS LAST,
      longitude ASC NULLS LAST, latitude ASC NULLS LAST, cuisines ASC NULLS LAST,
      average_cost_for_two ASC NULLS LAST, currency ASC NULLS LAST, has_table_booking ASC NULLS LAST,
      has_online_delivery ASC NULLS LAST, is_delivering_now ASC NULLS LAST, switch_to_order_menu ASC NULLS LAST,
      price_range ASC NULLS LAST, aggregate_rating ASC NULLS LAST, rating_text ASC NULLS LAST,
      file_date ASC NULLS LAST) AS rn FROM valid) WHERE rn = 1
),
codes AS (SELECT restaurant_id, list_sort(list_distinct(list(country_code))) AS codes FROM valid GROUP BY restaurant_id)
SELECT c.restaurant_id, c.codes, l.country_code AS latest_code, d.country AS latest_country
FROM codes c JOIN latest l ON c.restaurant_id = l.restaurant_id
LEFT JOIN (SELECT DISTINCT country_code, country FROM country_codes) d ON l.country_code = d.country_code
WHERE len(c.codes) >= 2
