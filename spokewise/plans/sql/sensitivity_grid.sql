-- The average bike's yearly profit in 27 scenarios.
WITH average AS (
    SELECT avg(total_trips) AS trips, avg(revenue_per_trip) AS fare, unnest(range(27)) AS step
    FROM {bike_unit_economics}
)
SELECT (step + 1)::INT AS scenario,
    554.995e0 * [0.7e0, 1, 1.3][step // 9 + 1] AS price,
    [0.7e0, 1, 1.3][step // 3 % 3 + 1] AS trips_factor,
    [0.10e0, 0.15, 0.20][step % 3 + 1] AS maintenance_cost_per_trip,
    trips * trips_factor * (fare - maintenance_cost_per_trip) - price / 2 - 96 AS profit,
    100 * profit / price AS roi
FROM average
