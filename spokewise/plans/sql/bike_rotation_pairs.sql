-- At each month's end, the heavily and lightly used bikes that should swap stations.
WITH dated AS (
    SELECT *, strftime(starttime, '%Y-%m') AS year_month FROM trips
), fleets AS (
    SELECT year_month, bikeid, to_station_id AS station_id,
        count(trip_id) OVER (PARTITION BY bikeid ORDER BY year_month) AS wear
    FROM dated
    WHERE bikeid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bikeid, year_month
        ORDER BY starttime DESC, stoptime DESC, to_station_id DESC NULLS LAST
    ) = 1
), traffic AS (
    SELECT year_month, from_station_id AS station_id, count(*) AS starts FROM dated GROUP BY ALL
), placed AS (
    SELECT year_month, bikeid, wear, station_id, coalesce(starts, 0) AS departures,
        quantile_cont(wear, [0.25, 0.75]) OVER (PARTITION BY year_month) AS quartiles
    FROM fleets LEFT JOIN traffic USING (year_month, station_id)
), heavy AS (
    SELECT *, row_number()
        OVER (PARTITION BY year_month ORDER BY departures DESC, wear DESC, bikeid) AS position
    FROM placed
    WHERE wear > quartiles[2] AND station_id IS NOT NULL
), light AS (
    SELECT *, row_number()
        OVER (PARTITION BY year_month ORDER BY departures, wear, bikeid) AS position
    FROM placed
    WHERE wear <= quartiles[1] AND station_id IS NOT NULL
)
SELECT year_month, position,
    heavy.bikeid AS heavy_bikeid, heavy.wear AS heavy_trips,
    heavy.station_id AS heavy_station_id, heavy.departures AS heavy_departures,
    light.bikeid AS light_bikeid, light.wear AS light_trips,
    light.station_id AS light_station_id, light.departures AS light_departures
FROM heavy JOIN light USING (year_month, position)
WHERE heavy.departures > light.departures
