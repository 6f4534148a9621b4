-- Every sighting with the configured audit columns.
SELECT restaurant_id, restaurant_name, country_code, city, address, locality, locality_verbose, longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, file_date, '01-04-2023' AS create_datetime, CAST(1 AS INTEGER) AS user_id FROM sightings
