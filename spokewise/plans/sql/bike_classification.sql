-- Each bike's usage profile, load category and flavor.
WITH profiles AS (
    SELECT bikeid,
        count(trip_id) AS total_trips,
        round_even(sum(finite_seconds) / count(finite_seconds) * 100, 0) / 100 AS avg_duration,
        round_even(coalesce(sum(finite_seconds), 0) * 100, 0) / 100 AS total_duration,
        count(DISTINCT from_station_id) AS unique_stations,
        round_even(sum(is_subscriber) / count(*) * 100, 0) / 100 AS subscriber_ratio
    FROM {labelled_trips}
    WHERE bikeid IS NOT NULL
    GROUP BY bikeid
), compared AS (
    SELECT *,
        quantile_cont(total_trips, [0.25, 0.5, 0.75]) OVER () AS quartiles,
        quantile_cont(unique_stations, 0.75) OVER () AS wide_reach
    FROM profiles
)
SELECT * EXCLUDE (quartiles, wide_reach),
    ['Премиум (высокая нагрузка)', 'Стандарт (средняя нагрузка)', 'Эконом (низкая нагрузка)',
     'Низкоиспользуемый'][1 + len([q FOR q IN quartiles IF q >= total_trips])] AS category,
    CASE WHEN avg_duration > 1800 THEN 'Длинные поездки'
         WHEN unique_stations > wide_reach THEN 'Межстанционный'
         WHEN subscriber_ratio > 0.7 THEN 'Подписочный'
         ELSE 'Разнообразный' END AS flavor
FROM compared
