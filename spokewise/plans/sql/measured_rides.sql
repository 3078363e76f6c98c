-- Every ride with its length and the year it is filed under.
SELECT *,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS ride_length_seconds,
    split_part(source_file, '/', 1) AS year
FROM rides
