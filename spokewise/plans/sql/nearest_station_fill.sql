-- The nearest station within 300 metres, which span less than 0.003 degrees of latitude.
WITH starts AS (
    SELECT row_number() OVER () AS number, ride_id, started_at, start_lat, start_lng,
        if(abs(start_lat) <= 90 AND abs(start_lng) <= 180, start_lat, NULL) AS lat,
        if(lat IS NULL, NULL, start_lng) AS lng
    FROM rides
    WHERE start_station_name IS NULL
), measured AS (
    SELECT *, 2 * 6371008.8e0 * asin(least(1, sqrt(
        sin(radians(latitude - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2
    ))) AS metres
    FROM starts
    LEFT JOIN (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
        ON latitude BETWEEN lat - 0.003 AND lat + 0.003
)
SELECT ride_id, started_at, start_lat, start_lng,
    if(metres <= 300, station_id, NULL) AS station_id,
    if(metres <= 300, station_name, NULL) AS station_name,
    if(metres <= 300, metres, NULL) AS distance_m
FROM measured
QUALIFY row_number() OVER (PARTITION BY number ORDER BY metres, measured.station_id) = 1
