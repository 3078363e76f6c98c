-- Each bike's profit under one cost policy for all.
SELECT bikeid AS bike_id, total_trips, active_days, trip_revenue, subscription_revenue,
    total_revenue,
    0.15e0 * total_trips AS maintenance_cost,
    5 * active_days / 30 AS insurance_cost,
    3 * active_days / 30 AS storage_cost,
    368.48e0 * active_days / 365.25 AS depreciation_cost,
    maintenance_cost + insurance_cost + storage_cost + depreciation_cost AS total_costs,
    total_revenue - total_costs AS profit,
    if(total_revenue > 0, 100 * profit / total_revenue, 0) AS profit_margin
FROM {bike_earnings}
