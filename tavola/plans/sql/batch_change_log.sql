-- Per restaurant and batch: new, or the columns changed since its previous valid batch.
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
paired AS (
  SELECT *, lag(file_date) OVER w AS previous_file_date,
         lag(restaurant_name) OVER w AS prev_restaurant_name,
         lag(country_code) OVER w AS prev_country_code,
         lag(city) OVER w AS prev_city,
         lag(address) OVER w AS prev_address,
         lag(locality) OVER w AS prev_locality,
         lag(locality_verbose) OVER w AS prev_locality_verbose,
         lag(longitude) OVER w AS prev_longitude,
         lag(latitude) OVER w AS prev_latitude,
         lag(cuisines) OVER w AS prev_cuisines,
         lag(average_cost_for_two) OVER w AS prev_average_cost_for_two,
         lag(currency) OVER w AS prev_currency,
         lag(has_table_booking) OVER w AS prev_has_table_booking,
         lag(has_online_delivery) OVER w AS prev_has_online_delivery,
         lag(is_delivering_now) OVER w AS prev_is_delivering_now,
         lag(switch_to_order_menu) OVER w AS prev_switch_to_order_menu,
         lag(price_range) OVER w AS prev_price_range,
         lag(aggregate_rating) OVER w AS prev_aggregate_rating,
         lag(rating_text) OVER w AS prev_rating_text,
         lag(votes) OVER w AS prev_votes
  FROM batch_rows WINDOW w AS (PARTITION BY restaurant_id ORDER BY file_date)
),
described AS (
  SELECT restaurant_id, file_date, previous_file_date,
         CASE WHEN previous_file_date IS NULL THEN 'new' ELSE 'changed' END AS change,
         CASE WHEN previous_file_date IS NULL THEN []::VARCHAR[]
              ELSE list_filter([CASE WHEN restaurant_name IS DISTINCT FROM prev_restaurant_name THEN 'restaurant_name' END, CASE WHEN country_code IS DISTINCT FROM prev_country_code THEN 'country_code' END, CASE WHEN city IS DISTINCT FROM prev_city THEN 'city' END, CASE WHEN address IS DISTINCT FROM prev_address THEN 'address' END, CASE WHEN locality IS DISTINCT FROM prev_locality THEN 'locality' END, CASE WHEN locality_verbose IS DISTINCT FROM prev_locality_verbose THEN 'locality_verbose' END, CASE WHEN longitude IS DISTINCT FROM prev_longitude THEN 'longitude' END, CASE WHEN latitude IS DISTINCT FROM prev_latitude THEN 'latitude' END, CASE WHEN cuisines IS DISTINCT FROM prev_cuisines THEN 'cuisines' END, CASE WHEN average_cost_for_two IS DISTINCT FROM prev_average_cost_for_two THEN 'average_cost_for_two' END, CASE WHEN currency IS DISTINCT FROM prev_currency THEN 'currency' END, CASE WHEN has_table_booking IS DISTINCT FROM prev_has_table_booking THEN 'has_table_booking' END, CASE WHEN has_online_delivery IS DISTINCT FROM prev_has_online_delivery THEN 'has_online_delivery' END, CASE WHEN is_delivering_now IS DISTINCT FROM prev_is_delivering_now THEN 'is_delivering_now' END, CASE WHEN switch_to_order_menu IS DISTINCT FROM prev_switch_to_order_menu THEN 'switch_to_order_menu' END, CASE WHEN price_range IS DISTINCT FROM prev_price_range THEN 'price_range' END, CASE WHEN aggregate_rating IS DISTINCT FROM prev_aggregate_rating THEN 'aggregate_rating' END, CASE WHEN rating_text IS DISTINCT FROM prev_rating_text THEN 'rating_text' END, CASE WHEN votes IS DISTINCT FROM prev_votes THEN 'votes' END], lambda x: x IS NOT NULL) END AS changed_columns
  FROM paired
)
SELECT * FROM described WHERE change = 'new' OR len(changed_columns) > 0
