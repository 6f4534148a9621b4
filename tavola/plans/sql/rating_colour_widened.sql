-- Rating colour of every sighting, the 32-bit rating widened and compared with 64-bit bounds.
SELECT restaurant_id, file_date, aggregate_rating,
       CASE WHEN CAST(aggregate_rating AS DOUBLE) BETWEEN CAST(1.9 AS DOUBLE) AND CAST(2.4 AS DOUBLE) THEN 'Red'
       WHEN CAST(aggregate_rating AS DOUBLE) BETWEEN CAST(2.5 AS DOUBLE) AND CAST(3.4 AS DOUBLE) THEN 'Amber'
       WHEN CAST(aggregate_rating AS DOUBLE) BETWEEN CAST(3.5 AS DOUBLE) AND CAST(3.9 AS DOUBLE) THEN 'Light Green'
       WHEN CAST(aggregate_rating AS DOUBLE) BETWEEN CAST(4.0 AS DOUBLE) AND CAST(4.4 AS DOUBLE) THEN 'Green'
       WHEN CAST(aggregate_rating AS DOUBLE) BETWEEN CAST(4.5 AS DOUBLE) AND CAST(5.0 AS DOUBLE) THEN 'Gold'
       ELSE 'NA' END AS m_rating_colour
FROM sightings
