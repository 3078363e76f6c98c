-- The names each station has carried.
SELECT station_id, regexp_replace(recorded_name, '^ +| +$', '', 'g') AS station_name,
    count(*) AS mentions,
    min(instant) AS first_seen,
    max(instant) AS last_seen,
    row_number() OVER (
        PARTITION BY station_id ORDER BY last_seen DESC, mentions DESC, station_name
    ) = 1 AS is_current
FROM {trip_ends}
WHERE station_name <> ''
GROUP BY station_id, station_name
