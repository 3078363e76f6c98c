-- Per year and station, the bike life used up and the bikes that fall due.
WITH aged AS (
    SELECT bikeid, starttime, from_station_id AS station_id, bike_price,
        epoch(starttime - min(starttime) OVER (PARTITION BY bikeid)) / 86400 / 365.25 AS age,
        age >= bike_lifespan AS is_overdue,
        depreciation_cost / bike_price / total_trips AS wear
    FROM trips JOIN {bike_unit_economics} ON bikeid = bike_id
), marked AS (
    SELECT *, is_overdue AND row_number()
        OVER (PARTITION BY bikeid, is_overdue ORDER BY starttime, station_id) = 1 AS falls_due
    FROM aged
    WHERE station_id IS NOT NULL
)
SELECT year(starttime) AS year, station_id, count(*) AS departures,
    rank() OVER (PARTITION BY year(starttime) ORDER BY count(*) DESC) AS busy_rank,
    count(*) FILTER (is_overdue) AS overdue_departures,
    avg(age) AS avg_age_years,
    sum(wear) AS lives_used,
    count(*) FILTER (falls_due) AS bikes_due,
    sum(if(falls_due, bike_price, 0)) AS renewal_cost
FROM marked
GROUP BY year(starttime), station_id
