-- Trips, revenue and bikes by year, season and payer, with all subtotals.
SELECT coalesce(year(starttime)::VARCHAR, 'all') AS year,
    coalesce(t.season_ru, 'all') AS season_ru,
    coalesce(t.payer, 'all') AS payer,
    count(*) AS trips,
    coalesce(sum(price), 0) AS revenue,
    count(DISTINCT bikeid) AS active_bikes
FROM {priced_trips} t
GROUP BY CUBE (year(starttime), t.season_ru, t.payer)
HAVING count(*) > 0
