-- The valid rides of each month.
SELECT strftime(started_at, '%Y-%m') AS year_month,
    count(*) AS rides,
    avg(ride_length_seconds) AS avg_duration,
    avg(if(member_casual = 'member', 100, 0)) AS member_pct,
    avg(if(start_station_name IS NULL, 100, 0)) AS off_station_pct
FROM {measured_rides}
WHERE ride_length_seconds BETWEEN 180 AND 86400
GROUP BY year_month
