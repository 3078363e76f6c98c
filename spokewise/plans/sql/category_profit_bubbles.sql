-- Each category's bikes, mean profit and share of the fleet.
SELECT category, count(*) AS bikes, avg(profit) AS avg_profit,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {bike_unit_economics}
GROUP BY category
