-- Restaurants whose summary row the newest batch adds or changes, with old and new batch and colour.
WITH after_run AS (
  WITH picked AS (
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
    WHERE cuisines IS NOT NULL AND cuisines <> '' AND lower(trim(cuisines)) <> 'nan' 
  ),
  dim AS (SELECT DISTINCT country_code, country FROM country_codes),
  chosen AS (
    SELECT p.*, d.country FROM picked p LEFT JOIN dim d ON p.country_code = d.country_code
    WHERE p.rn = 1 
  )
  SELECT restaurant_id, coalesce(restaurant_name, 'NA') AS restaurant_name, country_code,
         coalesce(city, 'NA') AS city, coalesce(address, 'NA') AS address,
         coalesce(locality, 'NA') AS locality, coalesce(locality_verbose, 'NA') AS locality_verbose,
         longitude, latitude, coalesce(cuisines, 'NA') AS cuisines, average_cost_for_two,
         coalesce(currency, 'NA') AS currency, has_table_booking, has_online_delivery,
         is_delivering_now, switch_to_order_menu, price_range, aggregate_rating,
         coalesce(rating_text, 'NA') AS rating_text, votes,
         CASE WHEN aggregate_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red'
         WHEN aggregate_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber'
         WHEN aggregate_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green'
         WHEN aggregate_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green'
         WHEN aggregate_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold'
         ELSE 'NA' END AS m_rating_colour,
         CASE WHEN list_bool_or([contains(lower(cuisines), k) FOR k IN ['north indian', 'south indian', 'mithai', 'kerala', 'hyderabadi', 'oriya', 'gujarati', 'rajasthani', 'kashmiri', 'bengali', 'maharashtrian']]) THEN 'Indian' ELSE 'World Cuisines' END AS m_cuisines,
         '01-04-2023' AS create_datetime, CAST(1 AS INTEGER) AS user_id,
         coalesce(file_date, 'NA') AS p_filedate, coalesce(country, 'NA') AS p_country_name
  FROM chosen
),
before_run AS (
  WITH picked AS (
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
    WHERE file_date IS DISTINCT FROM (SELECT max(file_date) FROM sightings WHERE regexp_full_match(file_date, '[0-9]{8}_[0-9]{6}') AND try_strptime(file_date, '%Y%m%d_%H%M%S') IS NOT NULL) AND cuisines IS NOT NULL AND cuisines <> '' AND lower(trim(cuisines)) <> 'nan' 
  ),
  dim AS (SELECT DISTINCT country_code, country FROM country_codes),
  chosen AS (
    SELECT p.*, d.country FROM picked p LEFT JOIN dim d ON p.country_code = d.country_code
    WHERE p.rn = 1 
  )
  SELECT restaurant_id, coalesce(restaurant_name, 'NA') AS restaurant_name, country_code,
         coalesce(city, 'NA') AS city, coalesce(address, 'NA') AS address,
         coalesce(locality, 'NA') AS locality, coalesce(locality_verbose, 'NA') AS locality_verbose,
         longitude, latitude, coalesce(cuisines, 'NA') AS cuisines, average_cost_for_two,
         coalesce(currency, 'NA') AS currency, has_table_booking, has_online_delivery,
         is_delivering_now, switch_to_order_menu, price_range, aggregate_rating,
         coalesce(rating_text, 'NA') AS rating_text, votes,
         CASE WHEN aggregate_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red'
         WHEN aggregate_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber'
         WHEN aggregate_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green'
         WHEN aggregate_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green'
         WHEN aggregate_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold'
         ELSE 'NA' END AS m_rating_colour,
         CASE WHEN list_bool_or([contains(lower(cuisines), k) FOR k IN ['north indian', 'south indian', 'mithai', 'kerala', 'hyderabadi', 'oriya', 'gujarati', 'rajasthani', 'kashmiri', 'bengali', 'maharashtrian']]) THEN 'Indian' ELSE 'World Cuisines' END AS m_cuisines,
         '01-04-2023' AS create_datetime, CAST(1 AS INTEGER) AS user_id,
         coalesce(file_date, 'NA') AS p_filedate, coalesce(country, 'NA') AS p_country_name
  FROM chosen
)
SELECT a.restaurant_id, CASE WHEN b.p_filedate IS NULL THEN 'added' ELSE 'updated' END AS change,
       b.p_filedate AS previous_file_date, a.p_filedate AS file_date,
       b.m_rating_colour AS previous_colour, a.m_rating_colour AS colour
FROM after_run a LEFT JOIN before_run b ON a.restaurant_id IS NOT DISTINCT FROM b.restaurant_id
WHERE b.p_filedate IS NULL OR NOT (
    a.restaurant_id IS NOT DISTINCT FROM b.restaurant_id
    AND a.restaurant_name IS NOT DISTINCT FROM b.restaurant_name
    AND a.country_code IS NOT DISTINCT FROM b.country_code
    AND a.city IS NOT DISTINCT FROM b.city
    AND a.address IS NOT DISTINCT FROM b.address
    AND a.locality IS NOT DISTINCT FROM b.locality
    AND a.locality_verbose IS NOT DISTINCT FROM b.locality_verbose
    AND a.longitude IS NOT DISTINCT FROM b.longitude
    AND a.latitude IS NOT DISTINCT FROM b.latitude
    AND a.cuisines IS NOT DISTINCT FROM b.cuisines
    AND a.average_cost_for_two IS NOT DISTINCT FROM b.average_cost_for_two
    AND a.currency IS NOT DISTINCT FROM b.currency
    AND a.has_table_booking IS NOT DISTINCT FROM b.has_table_booking
    AND a.has_online_delivery IS NOT DISTINCT FROM b.has_online_delivery
    AND a.is_delivering_now IS NOT DISTINCT FROM b.is_delivering_now
    AND a.switch_to_order_menu IS NOT DISTINCT FROM b.switch_to_order_menu
    AND a.price_range IS NOT DISTINCT FROM b.price_range
    AND a.aggregate_rating IS NOT DISTINCT FROM b.aggregate_rating
    AND a.rating_text IS NOT DISTINCT FROM b.rating_text
    AND a.votes IS NOT DISTINCT FROM b.votes
    AND a.m_rating_colour IS NOT DISTINCT FROM b.m_rating_colour
    AND a.m_cuisines IS NOT DISTINCT FROM b.m_cuisines
    AND a.create_datetime IS NOT DISTINCT FROM b.create_datetime
    AND a.user_id IS NOT DISTINCT FROM b.user_id
    AND a.p_filedate IS NOT DISTINCT FROM b.p_filedate
    AND a.p_country_name IS NOT DISTINCT FROM b.p_country_name)
