-- Demand per season with its daily average and rank.
SELECT season_ru,
    count(trip_id) AS total_trips,
    round_even(sum(finite_seconds) / count(finite_seconds) * 100, 0) / 100 AS avg_duration,
    round_even(sum(is_subscriber) / count(*) * 100 * 100, 0) / 100 AS subscriber_pct,
    (epoch_us(max(starttime)) - epoch_us(min(starttime))) // 86400000000 AS days_in_data,
    round_even(total_trips / nullif(days_in_data, 0), 0) AS avg_daily_trips,
    count(DISTINCT starttime::DATE) AS active_dates,
    (row_number() OVER (ORDER BY total_trips DESC, season_ord))::INT AS busy_rank
FROM {labelled_trips}
GROUP BY season_ru, season_ord
