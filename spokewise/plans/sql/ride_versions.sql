-- Every delivered version of every ride, with its length.
SELECT *,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS ride_length_seconds,
    ride_length_seconds BETWEEN 180 AND 86400 AS is_valid
FROM (SELECT * FROM ride_reissues UNION ALL BY NAME SELECT * FROM rides)
