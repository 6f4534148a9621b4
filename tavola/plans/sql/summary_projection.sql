-- Every sighting described and laid out as a summary row, without choosing or filling.
SELECT s.restaurant_id, s.restaurant_name, s.country_code, s.city, s.address, s.locality,
       s.locality_verbose, s.longitude, s.latitude, s.cuisines, s.average_cost_for_two, s.currency,
       s.has_table_booking, s.has_online_delivery, s.is_delivering_now, s.switch_to_order_menu,
       s.price_range, s.aggregate_rating, s.rating_text, s.votes,
       CASE WHEN s.aggregate_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red'
       WHEN s.aggregate_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber'
       WHEN s.aggregate_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green'
       WHEN s.aggregate_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green'
       WHEN s.aggregate_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold'
       ELSE 'NA' END AS m_rating_colour,
       CASE WHEN list_bool_or([contains(lower(s.cuisines), k) FOR k IN ['north indian', 'south indian', 'mithai', 'kerala', 'hyderabadi', 'oriya', 'gujarati', 'rajasthani', 'kashmiri', 'bengali', 'maharashtrian']]) THEN 'Indian' ELSE 'World Cuisines' END AS m_cuisines,
       '01-04-2023' AS create_datetime, CAST(1 AS INTEGER) AS user_id,
       s.file_date AS p_filedate, d.country AS p_country_name
FROM sightings s LEFT JOIN (SELECT DISTINCT country_code, country FROM country_codes) d
  ON s.country_code = d.country_code
