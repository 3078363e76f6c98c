-- Pearson's coefficient for every pair of the main per-bike figures.
WITH fleet AS (
    SELECT bike_id, total_trips::DOUBLE AS total_trips, bike_price, total_revenue, total_costs,
        profit, profit_margin, roi_percent, trips_per_day
    FROM {bike_unit_economics}
), figures AS (
    UNPIVOT fleet ON COLUMNS(* EXCLUDE bike_id) INTO NAME metric VALUE figure
), names AS (
    SELECT ['total_trips', 'bike_price', 'total_revenue', 'total_costs', 'profit',
        'profit_margin', 'roi_percent', 'trips_per_day'] AS metrics, unnest(range(64)) AS cell
), pairs AS (
    SELECT metrics[cell // 8 + 1] AS metric_x, metrics[cell % 8 + 1] AS metric_y FROM names
)
SELECT metric_x, metric_y,
    CASE WHEN min(x.figure) < max(x.figure) AND min(y.figure) < max(y.figure)
        THEN corr(x.figure, y.figure) END AS correlation
FROM pairs
LEFT JOIN figures x ON x.metric = metric_x
LEFT JOIN figures y ON y.metric = metric_y AND y.bike_id = x.bike_id
GROUP BY metric_x, metric_y
