-- Least-squares votes per day for each restaurant with at least three valid batches.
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
pts AS (
  SELECT restaurant_id,
         (epoch(strptime(file_date, '%Y%m%d_%H%M%S')) - epoch(TIMESTAMP '2024-01-01 00:00:00')) / 86400.0 AS t,
         CAST(votes AS DOUBLE) AS v
  FROM batch_rows WHERE votes IS NOT NULL
)
SELECT restaurant_id, CAST(count(*) AS INTEGER) AS batches,
       regr_slope(v, t) AS slope_per_day, regr_intercept(v, t) AS intercept
FROM pts GROUP BY restaurant_id
HAVING count(*) >= 3 AND count(DISTINCT t) >= 2
