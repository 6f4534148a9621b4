-- Type-2 versions of each restaurant's tracked attributes, with validity intervals from batch stamps.
WITH batch_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id, file_date ORDER BY
        CASE WHEN regexp_full_match(file_date, '[0-9]{8}_[0-9]{6}') AND try_strptime(file_date, '%Y%m%d_%H%M%S') IS NOT NULL THEN file_date END DESC NULLS LAST,
      votes DESC NULLS LAST,
      restaurant_id ASC NULLS LAST, restaurant_name ASC NULLS LAST, country_code ASC NULLS LAST,
      city ASC NULLS LAST, address ASC NULLS LAST, locality ASC NULLS LAST, locality_verbose ASC NULLS LAST,
      longitude ASC NULLS LAST, latitude ASC NULLS LAST, cuisines ASC NULLS LAST,
      average_cost_for_two ASC NULLS LAST, currency ASC NULLS LAST, has_table_booking ASC NULLS LAST,
      has_online_delivery ASC NULLS LAST, is_delivering_now ASC NULLS LAST, switch_to_order_menu ASC NULLS LAST,
      price_range ASC NULLS LAST, aggregate_rating ASC NULLS LAST, rating_text ASC NULLS LAST,
      file_date ASC NULLS LAST) AS rn
    FROM sightings
    WHERE cuisines IS NOT NULL AND cuisines <> '' AND lower(trim(cuisines)) <> 'nan' AND restaurant_id IS NOT NULL AND regexp_full_match(file_date, '[0-9]{8}_[0-9]{6}') AND try_strptime(file_date, '%Y%m%d_%H%M%S') IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, row_number() OVER w AS k,
         lag(restaurant_name) OVER w AS prev_restaurant_name,
         lag(country_code) OVER w AS prev_country_code,
         lag(city) OVER w AS prev_city,
         lag(address) OVER w AS prev_address,
         lag(cuisines) OVER w AS prev_cuisines,
         lag(price_range) OVER w AS prev_price_range,
         lag(average_cost_for_two) OVER w AS prev_average_cost_for_two
  FROM batch_rows WINDOW w AS (PARTITION BY restaurant_id ORDER BY file_date)
),
starts AS (SELECT * FROM flagged WHERE k = 1 OR NOT (restaurant_name IS NOT DISTINCT FROM prev_restaurant_name AND country_code IS NOT DISTINCT FROM prev_country_code AND city IS NOT DISTINCT FROM prev_city AND address IS NOT DISTINCT FROM prev_address AND cuisines IS NOT DISTINCT FROM prev_cuisines AND price_range IS NOT DISTINCT FROM prev_price_range AND average_cost_for_two IS NOT DISTINCT FROM prev_average_cost_for_two))
SELECT restaurant_id, restaurant_name, country_code, city, address, cuisines, price_range, average_cost_for_two,
       strptime(file_date, '%Y%m%d_%H%M%S') AS valid_from,
       strptime(lead(file_date) OVER (PARTITION BY restaurant_id ORDER BY file_date), '%Y%m%d_%H%M%S') AS valid_to,
       lead(file_date) OVER (PARTITION BY restaurant_id ORDER BY file_date) IS NULL AS is_current
FROM starts
