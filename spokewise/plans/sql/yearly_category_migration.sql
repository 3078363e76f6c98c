-- How bikes move between categories from year to year.
WITH loads AS (
    SELECT bikeid, year(starttime)::INT AS year, count(trip_id) AS numbered,
        quantile_cont(numbered, [0.25, 0.5, 0.75]) OVER (PARTITION BY year) AS quartiles
    FROM trips
    WHERE bikeid IS NOT NULL
    GROUP BY bikeid, year
), classified AS (
    SELECT bikeid, year,
        ['Премиум (высокая нагрузка)', 'Стандарт (средняя нагрузка)', 'Эконом (низкая нагрузка)',
         'Низкоиспользуемый'][1 + len([q FOR q IN quartiles IF q >= numbered])] AS category
    FROM loads
), steps AS (
    SELECT coalesce(later.year, earlier.year + 1) AS year,
        coalesce(earlier.category, 'absent') AS from_category,
        coalesce(later.category, 'absent') AS to_category
    FROM classified earlier
    FULL JOIN classified later ON later.bikeid = earlier.bikeid AND later.year = earlier.year + 1
)
SELECT year, from_category, to_category, count(*) AS bikes,
    100 * bikes / sum(bikes) OVER (PARTITION BY year, from_category) AS share_pct
FROM steps
WHERE year > (SELECT min(year) FROM loads) AND year <= (SELECT max(year) FROM loads)
GROUP BY year, from_category, to_category
