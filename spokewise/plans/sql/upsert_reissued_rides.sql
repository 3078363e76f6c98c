-- The current version of every ride, where it is valid.
SELECT ride_id, source_file, delivered_at, started_at, ended_at, ride_length_seconds
FROM {ride_versions}
WHERE ride_id IS NOT NULL
QUALIFY is_valid AND row_number() OVER (
    PARTITION BY ride_id
    ORDER BY delivered_at DESC NULLS LAST, source_file DESC, ended_at DESC NULLS LAST,
        started_at DESC NULLS LAST
) = 1
