-- Each monthly file's rides before and after its latest delivery.
WITH versions AS (
    SELECT *, delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY source_file)
        AS is_latest
    FROM {ride_versions}
)
SELECT source_file,
    max(delivered_at) AS delivered_at,
    count(*) FILTER (is_valid AND delivered_at IS NULL) AS rides_before,
    count(*) FILTER (is_valid AND is_latest) AS rides_after,
    count(DISTINCT ride_id) FILTER (is_valid AND is_latest) AS distinct_rides,
    coalesce(sum(ride_length_seconds) FILTER (is_valid AND is_latest), 0) AS total_seconds
FROM versions
GROUP BY source_file
