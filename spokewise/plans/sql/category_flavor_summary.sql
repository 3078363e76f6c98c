-- Bikes and profit by category and flavor, with the totals of each.
WITH fleet AS {bike_unit_economics}
SELECT coalesce(fleet.category, 'all') AS category,
    coalesce(fleet.flavor, 'all') AS flavor,
    count(*) AS bikes,
    100 * count(*) / (SELECT count(*) FROM fleet) AS share_pct,
    sum(profit) AS total_profit,
    avg(profit) AS avg_profit
FROM fleet
GROUP BY GROUPING SETS ((fleet.category, fleet.flavor), (fleet.category), (fleet.flavor))
