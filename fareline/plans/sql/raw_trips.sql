-- Every raw trip with its stored columns.
SELECT * FROM yellow_trips
