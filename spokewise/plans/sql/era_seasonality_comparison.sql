-- The monthly pattern of archive and feed.
SELECT source, month(started_at)::INT AS month_num,
    count(*) AS trips,
    count(DISTINCT start_year) AS years_seen,
    count(*) / years_seen AS trips_per_year,
    trips_per_year / avg(trips_per_year) OVER (PARTITION BY source) AS seasonal_index,
    avg(if(rider_class = 'member', 100, 0)) AS member_pct,
    median(duration_seconds) AS median_seconds
FROM {unified_trip_history}
GROUP BY source, month_num
