-- Each station's quietest three hours on end between 8:00 and 18:00.
WITH visits AS {trip_ends}, days AS (
    SELECT station_id, count(*) AS all_visits, unnest(range(1, 8)) AS weekday_ord
    FROM visits
    GROUP BY station_id
), windows AS (
    SELECT *, unnest(range(8, 16))::INT AS from_hour FROM days
), disturbed AS (
    SELECT w.*, count(v.instant) AS visits_in_window
    FROM windows w LEFT JOIN visits v
        ON v.station_id = w.station_id AND isodow(v.instant) = w.weekday_ord
        AND hour(v.instant) BETWEEN w.from_hour AND w.from_hour + 2
    GROUP BY ALL
)
SELECT station_id,
    ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота',
     'Воскресенье'][weekday_ord] AS day_of_week_ru,
    from_hour, from_hour + 3 AS until_hour,
    visits_in_window, 100 * visits_in_window / all_visits AS visits_pct
FROM disturbed
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id ORDER BY visits_in_window, weekday_ord, from_hour
)
