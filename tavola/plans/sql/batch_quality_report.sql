-- Per batch: rows, distinct rows, missing ids, invalid cuisines, unrated rows, colour NA, unknown countries.
WITH d AS (SELECT file_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sightings) GROUP BY file_date)
SELECT s.file_date, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE restaurant_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE NOT coalesce(cuisines IS NOT NULL AND cuisines <> '' AND lower(trim(cuisines)) <> 'nan', false)) AS invalid_cuisines,
       count(*) FILTER (WHERE aggregate_rating IS NULL OR isnan(aggregate_rating) OR aggregate_rating = 0) AS unrated,
       count(*) FILTER (WHERE (CASE WHEN aggregate_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red' WHEN aggregate_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber' WHEN aggregate_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green' WHEN aggregate_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green' WHEN aggregate_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold' ELSE 'NA' END) = 'NA') AS colour_na,
       count(*) FILTER (WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code FROM country_codes)) AS unknown_country,
       coalesce(any_value(regexp_full_match(s.file_date, '[0-9]{8}_[0-9]{6}') AND try_strptime(s.file_date, '%Y%m%d_%H%M%S') IS NOT NULL), false) AS stamp_valid
FROM sightings s JOIN d ON s.file_date = d.file_date
GROUP BY s.file_date
