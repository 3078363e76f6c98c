-- The twenty busiest routes of each season.
SELECT season_ru,
    (row_number() OVER (
        PARTITION BY season_ru ORDER BY count(*) DESC, from_station_id, to_station_id
    ))::INT AS position,
    from_station_id, to_station_id,
    origin.station_name AS from_name,
    destination.station_name AS to_name,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY season_ru) AS share_pct,
    median(finite_seconds) AS median_seconds
FROM {labelled_trips}
LEFT JOIN stations origin ON origin.station_id = from_station_id
LEFT JOIN stations destination ON destination.station_id = to_station_id
WHERE from_station_id IS NOT NULL AND to_station_id IS NOT NULL
GROUP BY season_ru, from_station_id, to_station_id, from_name, to_name
QUALIFY position <= 20
