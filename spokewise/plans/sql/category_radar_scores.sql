-- The upper categories' means, scaled to the range of the fleet.
WITH figures AS (
    SELECT category,
        unnest(['profit', 'roi_percent', 'trips_per_day', 'revenue_per_trip', 'profit_margin'])
            AS metric,
        unnest([profit, roi_percent, trips_per_day, revenue_per_trip, profit_margin]) AS figure
    FROM {bike_unit_economics}
), ranges AS (
    SELECT metric, min(figure) AS fleet_min, max(figure) AS fleet_max FROM figures GROUP BY metric
)
SELECT category, metric, avg(figure) AS category_mean, fleet_min, fleet_max,
    if(fleet_max > fleet_min, (category_mean - fleet_min) / (fleet_max - fleet_min), 0.5) AS score
FROM figures JOIN ranges USING (metric)
WHERE category <> 'Низкоиспользуемый'
GROUP BY category, metric, fleet_min, fleet_max
