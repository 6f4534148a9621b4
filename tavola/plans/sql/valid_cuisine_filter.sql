-- Sightings whose cuisines is present, non-empty and not the text NaN.
SELECT restaurant_id, restaurant_name, country_code, city, address, locality, locality_verbose, longitude, latitude, cuisines, average_cost_for_two, currency, has_table_booking, has_online_delivery, is_delivering_now, switch_to_order_menu, price_range, aggregate_rating, rating_text, votes, file_date FROM sightings WHERE cuisines IS NOT NULL AND cuisines <> '' AND lower(trim(cuisines)) <> 'nan'
