-- Country codes used but not listed ('orphan'), listed but unused ('unused'), or both ('ok').
WITH used AS (
  SELECT country_code, count(*) AS sightings, count(DISTINCT restaurant_id) AS restaurants
  FROM sightings GROUP BY country_code
),
listed AS (SELECT country_code, min(country) AS country FROM country_codes GROUP BY country_code)
SELECT coalesce(u.country_code, l.country_code) AS country_code, l.country,
       coalesce(u.sightings, 0) AS sightings, coalesce(u.restaurants, 0) AS restaurants,
       CASE WHEN u.country_code IS NULL AND l.country_code IS NULL THEN 'orphan'
            WHEN l.country_code IS NULL THEN 'orphan'
            WHEN u.sightings IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM used u FULL OUTER JOIN listed l ON u.country_code = l.country_code
