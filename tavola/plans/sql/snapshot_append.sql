-- Every sighting once, plus the rows of the text-greatest batch a second time.
SELECT * FROM sightings
UNION ALL
SELECT * FROM sightings WHERE file_date = (SELECT max(file_date) FROM sightings)
