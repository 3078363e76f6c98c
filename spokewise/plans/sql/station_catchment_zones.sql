-- The zones that links to main destinations form.
WITH RECURSIVE routes AS (
    SELECT from_station_id, to_station_id, count(*) AS ridden
    FROM trips
    WHERE from_station_id <> to_station_id
    GROUP BY ALL
), main AS (
    SELECT from_station_id AS station_id,
        first(to_station_id ORDER BY ridden DESC, to_station_id) AS main_destination
    FROM routes
    GROUP BY from_station_id
), links AS (
    SELECT unnest([station_id, main_destination]) AS here,
        unnest([main_destination, station_id]) AS there
    FROM main
), reached (station_id, other) AS (
    SELECT id, id FROM (SELECT unnest([from_station_id, to_station_id]) AS id FROM routes)
    UNION
    SELECT station_id, there FROM reached JOIN links ON here = other
)
SELECT station_id, main_destination, min(other) AS zone_id, count(DISTINCT other) AS zone_size
FROM reached LEFT JOIN main USING (station_id)
GROUP BY station_id, main_destination
