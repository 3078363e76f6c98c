-- The fleet's headline figures.
SELECT count(*) AS bikes,
    avg(profit) AS avg_profit,
    avg(profit_margin) AS avg_margin,
    if(sum(total_revenue) <= 0, 0, 100 * sum(profit) / sum(total_revenue)) AS fleet_margin,
    100 * avg((profit > 0)::INT) AS profitable_pct,
    avg(bike_price / (30 * profit / active_days)) FILTER (profit > 0) AS avg_payback_months,
    (SELECT max(total_trips) / nullif(min(total_trips), 0) FROM {season_profile})
        AS seasonality_ratio
FROM {bike_unit_economics}
