-- Restaurants per (previous colour, latest colour) over their two latest valid batches.
WITH trend AS (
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
ordered AS (
  SELECT *, row_number() OVER w AS k,
         lead(file_date) OVER w AS previous_file_date,
         lead(aggregate_rating) OVER w AS previous_rating,
         lead(votes) OVER w AS previous_votes
  FROM batch_rows WINDOW w AS (PARTITION BY restaurant_id ORDER BY file_date DESC)
)
SELECT restaurant_id, file_date AS latest_file_date, previous_file_date,
       aggregate_rating AS latest_rating, previous_rating,
       CASE WHEN aggregate_rating > 0 AND aggregate_rating <= 5 AND NOT isnan(aggregate_rating)
             AND previous_rating > 0 AND previous_rating <= 5 AND NOT isnan(previous_rating)
            THEN CAST(aggregate_rating AS DOUBLE) - CAST(previous_rating AS DOUBLE) END AS rating_delta,
       CAST(votes AS BIGINT) - CAST(previous_votes AS BIGINT) AS votes_delta
FROM ordered WHERE k = 1 AND previous_file_date IS NOT NULL

)
SELECT CASE WHEN previous_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red' WHEN previous_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber' WHEN previous_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green' WHEN previous_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green' WHEN previous_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold' ELSE 'NA' END AS from_colour, CASE WHEN latest_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red' WHEN latest_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber' WHEN latest_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green' WHEN latest_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green' WHEN latest_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold' ELSE 'NA' END AS to_colour, count(*) AS restaurants
FROM trend GROUP BY 1, 2
