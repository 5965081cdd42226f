-- Every delivered trip event.
SELECT * FROM trip_events
