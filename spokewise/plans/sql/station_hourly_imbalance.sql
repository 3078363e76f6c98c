-- Each station's flow over the hours of working days and weekends.
WITH events AS (
    SELECT station_id, isodow(instant) >= 6 AS is_weekend, hour(instant)::INT AS hour, departs
    FROM {trip_ends}
), clock AS (
    SELECT station_id, is_weekend, unnest(range(24))::INT AS hour
    FROM events
    GROUP BY station_id, is_weekend
), flows AS (
    SELECT station_id, is_weekend, hour,
        count(*) FILTER (departs) AS departures,
        count(*) FILTER (NOT departs) AS arrivals,
        arrivals - departures AS net_arrivals,
        (sum(net_arrivals) OVER (PARTITION BY station_id, is_weekend ORDER BY hour))::BIGINT
            AS running_net
    FROM clock LEFT JOIN events USING (station_id, is_weekend, hour)
    GROUP BY station_id, is_weekend, hour
)
SELECT *,
    row_number() OVER (PARTITION BY station_id, is_weekend ORDER BY running_net, hour) = 1
        AS is_low_point
FROM flows
