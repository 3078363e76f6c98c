-- Moves between the station where a bike was left and the one it was next taken from.
WITH legs AS (
    SELECT DISTINCT bikeid, starttime, stoptime, from_station_id, to_station_id
    FROM trips
    WHERE bikeid IS NOT NULL
), linked AS (
    SELECT bikeid,
        to_station_id AS left_station_id,
        lead(from_station_id) OVER in_order AS found_station_id,
        (epoch_us(lead(starttime) OVER in_order) - epoch_us(stoptime)) / 3.6e9 AS gap_hours
    FROM legs
    WINDOW in_order AS (
        PARTITION BY bikeid
        ORDER BY starttime, stoptime, from_station_id NULLS LAST, to_station_id NULLS LAST
    )
)
SELECT left_station_id, found_station_id, count(*) AS moves, count(DISTINCT bikeid) AS bikes,
    avg(greatest(gap_hours, 0)) AS avg_gap_hours
FROM linked
WHERE left_station_id <> found_station_id
GROUP BY ALL
