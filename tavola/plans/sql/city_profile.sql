-- Per stored (country, city): restaurants, Indian share, delivery and booking shares, mean rating.
WITH summary AS (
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
)
SELECT p_country_name, city, count(*) AS restaurants,
       avg(CASE WHEN m_cuisines = 'Indian' THEN 1.0 ELSE 0.0 END) AS indian_share,
       avg(CASE WHEN has_online_delivery = 1 THEN 1.0 ELSE 0.0 END) AS online_share,
       avg(CASE WHEN has_table_booking = 1 THEN 1.0 ELSE 0.0 END) AS booking_share,
       avg(CASE WHEN aggregate_rating > 0 AND aggregate_rating <= 5 AND NOT isnan(aggregate_rating)
                THEN CAST(aggregate_rating AS DOUBLE) END) AS mean_rating
FROM summary GROUP BY p_country_name, city
