-- How far each station's stock swings within a date, against its docks.
WITH swings AS (
    SELECT station_id, (greatest(max(level), 0) - least(min(level), 0))::BIGINT AS swing
    FROM {station_levels}
    GROUP BY station_id, visit_date
)
SELECT station_id, docks, count(*) AS active_dates, avg(swing) AS avg_swing,
    max(swing) AS max_swing,
    if(docks IS NULL, NULL, count(*) FILTER (swing > docks)) AS dates_over_docks
FROM swings LEFT JOIN stations USING (station_id)
GROUP BY station_id, docks
