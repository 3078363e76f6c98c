-- Each month's bikes, handed out one by one to where they save the most departures.
WITH needs AS (
    SELECT strftime(visit_date, '%Y-%m') AS year_month, station_id, docks,
        greatest(-min(level), 0)::BIGINT AS need
    FROM {station_levels} JOIN stations USING (station_id)
    WHERE docks > 0
    GROUP BY station_id, docks, visit_date
    HAVING bool_or(departs)
), fleets AS (
    SELECT strftime(starttime, '%Y-%m') AS year_month, count(DISTINCT bikeid) AS fleet
    FROM trips
    GROUP BY ALL
), offers AS (
    SELECT year_month, station_id,
        row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, station_id, nth) AS turn
    FROM (SELECT *, unnest(range(least(need, docks))) AS nth FROM needs)
    GROUP BY year_month, station_id, nth
), stocks AS (
    SELECT year_month, station_id, count(*) FILTER (turn <= fleet) AS stock
    FROM offers JOIN fleets USING (year_month)
    GROUP BY ALL
)
SELECT year_month, station_id, docks, fleet, max(need) AS peak_need,
    coalesce(stock, 0) AS bikes,
    sum(greatest(need - coalesce(stock, 0), 0))::BIGINT AS shortfall
FROM needs JOIN fleets USING (year_month) LEFT JOIN stocks USING (year_month, station_id)
GROUP BY year_month, station_id, docks, fleet, stock
