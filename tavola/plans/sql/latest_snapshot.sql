-- Each restaurant's preferred sighting: newest valid stamp, most votes, then the other columns ascending.
SELECT restaurant_id, restaurant_name, country_code, city, address, locality, locality_verbose, longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, file_date FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY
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
) WHERE rn = 1
