-- Each bike's use, earnings and last station.
WITH last_stops AS (
    SELECT bikeid,
        first(to_station_id ORDER BY stoptime DESC, to_station_id DESC NULLS LAST)
            AS last_station_id
    FROM trips
    GROUP BY bikeid
)
SELECT * FROM {bike_earnings} JOIN last_stops USING (bikeid)
