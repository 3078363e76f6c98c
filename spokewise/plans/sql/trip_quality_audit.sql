-- Failed rows per year and rule.
WITH checked AS (
    SELECT year(starttime)::INT AS year, MAP {
        'null_trip_id': trip_id IS NULL,
        'null_bikeid': bikeid IS NULL,
        'repeated_trip_id': count(trip_id) OVER (PARTITION BY trip_id) > 1,
        'missing_duration': finite_seconds IS NULL,
        'duration_out_of_range': finite_seconds < 180 OR finite_seconds > 86400,
        'duration_mismatch':
            abs(finite_seconds - (epoch_us(stoptime) - epoch_us(starttime)) / 1e6) > 60,
        'stop_before_start': stoptime < starttime,
        'unknown_usertype': usertype IS NULL OR usertype NOT IN ('Subscriber', 'Customer'),
        'unknown_station': origin.station_id IS NULL OR destination.station_id IS NULL
    } AS faults
    FROM {labelled_trips}
    LEFT JOIN stations origin ON origin.station_id = from_station_id
    LEFT JOIN stations destination ON destination.station_id = to_station_id
), verdicts AS (
    SELECT year, unnest(map_keys(faults)) AS rule, unnest(map_values(faults)) AS fails FROM checked
)
SELECT year, rule, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
    100 * failed_rows / checked_rows AS failed_pct
FROM verdicts
GROUP BY year, rule
