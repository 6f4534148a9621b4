-- Cuisine class of every sighting by case-insensitive keyword substrings.
SELECT restaurant_id, file_date, cuisines, CASE WHEN list_bool_or([contains(lower(cuisines), k) FOR k IN ['north indian', 'south indian', 'mithai', 'kerala', 'hyderabadi', 'oriya', 'gujarati', 'rajasthani', 'kashmiri', 'bengali', 'maharashtrian']]) THEN 'Indian' ELSE 'World Cuisines' END AS m_cuisines
FROM sightings
