-- The archive's size, fleet, stations and period.
SELECT count(*) AS total_rows,
    (SELECT count(*) FROM (DESCRIBE trips))::INT AS column_count,
    count(trip_id) AS rows_with_id,
    count(DISTINCT trip_id) AS distinct_trip_ids,
    count(DISTINCT bikeid) AS distinct_bikes,
    count(DISTINCT from_station_id) AS distinct_origins,
    min(starttime)::DATE AS first_date,
    max(starttime)::DATE AS last_date,
    count(DISTINCT year(starttime)) AS distinct_years
FROM trips
