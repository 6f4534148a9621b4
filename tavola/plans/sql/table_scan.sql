-- The snapshot read back from its table: every sighting unchanged.
SELECT * FROM sightings
