-- The fleet's revenues and costs with their shares.
WITH totals AS (
    SELECT coalesce(sum(COLUMNS('^(trip_revenue|subscription_revenue|.*_cost)$')), 0)
    FROM {bike_unit_economics}
), components AS (
    SELECT component, split_part(component, '_', 2) AS side, amount
    FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME component VALUE amount)
)
SELECT *, 100 * amount / nullif(sum(amount) OVER (PARTITION BY side), 0) AS share_pct
FROM components
