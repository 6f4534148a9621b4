-- Every sighting with NULL text shown as NA.
SELECT restaurant_id, coalesce(restaurant_name, 'NA') AS restaurant_name, country_code,
       coalesce(city, 'NA') AS city, coalesce(address, 'NA') AS address,
       coalesce(locality, 'NA') AS locality, coalesce(locality_verbose, 'NA') AS locality_verbose,
       longitude, latitude, coalesce(cuisines, 'NA') AS cuisines, average_cost_for_two,
       coalesce(currency, 'NA') AS currency, has_table_booking, has_online_delivery,
       is_delivering_now, switch_to_order_menu, price_range, aggregate_rating,
       coalesce(rating_text, 'NA') AS rating_text, votes, coalesce(file_date, 'NA') AS file_date
FROM sightings
