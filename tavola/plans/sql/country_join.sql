-- Every sighting with the country name of its code (NULL when unknown).
SELECT s.*, d.country
FROM sightings s LEFT JOIN (SELECT DISTINCT country_code, country FROM country_codes) d
  ON s.country_code = d.country_code
