-- Daily trips with moving averages and the year before.
SELECT trip_date, trips,
    if(count(*) OVER one_week = 7, avg(trips) OVER one_week, NULL) AS avg_7d,
    if(count(*) OVER four_weeks = 28, avg(trips) OVER four_weeks, NULL) AS avg_28d,
    lag(trips, 364) OVER (ORDER BY trip_date) AS trips_year_before,
    100 * (trips - trips_year_before) / nullif(trips_year_before, 0) AS change_pct,
    (sum(trips) OVER (PARTITION BY year(trip_date) ORDER BY trip_date))::BIGINT AS year_to_date
FROM {daily_trips}
WINDOW one_week AS (ORDER BY trip_date ROWS 6 PRECEDING),
    four_weeks AS (ORDER BY trip_date ROWS 27 PRECEDING)
