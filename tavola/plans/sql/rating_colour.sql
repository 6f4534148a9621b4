-- Rating colour of every sighting, bands compared in 32-bit float.
SELECT restaurant_id, file_date, aggregate_rating,
       CASE WHEN aggregate_rating BETWEEN CAST(1.9 AS FLOAT) AND CAST(2.4 AS FLOAT) THEN 'Red'
       WHEN aggregate_rating BETWEEN CAST(2.5 AS FLOAT) AND CAST(3.4 AS FLOAT) THEN 'Amber'
       WHEN aggregate_rating BETWEEN CAST(3.5 AS FLOAT) AND CAST(3.9 AS FLOAT) THEN 'Light Green'
       WHEN aggregate_rating BETWEEN CAST(4.0 AS FLOAT) AND CAST(4.4 AS FLOAT) THEN 'Green'
       WHEN aggregate_rating BETWEEN CAST(4.5 AS FLOAT) AND CAST(5.0 AS FLOAT) THEN 'Gold'
       ELSE 'NA' END AS m_rating_colour
FROM sightings
