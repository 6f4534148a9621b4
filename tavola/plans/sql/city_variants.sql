-- City names that differ only by letter case or surrounding spaces.
SELECT lower(trim(city)) AS city_key, list_sort(list_distinct(list(city))) AS spellings, count(*) AS rows
FROM sightings WHERE city IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT city) >= 2
