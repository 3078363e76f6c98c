-- Revenue, costs and profit by origin.
SELECT from_station_id AS station_id,
    count(*) AS trips,
    sum(coalesce(price, 0)) AS trip_revenue,
    sum(b.subscription_revenue / total_trips) AS subscription_revenue,
    sum(total_costs / total_trips) AS costs,
    sum(coalesce(price, 0) + (b.subscription_revenue - total_costs) / total_trips) AS profit,
    avg(coalesce(price, 0) + (b.subscription_revenue - total_costs) / total_trips)
        AS profit_per_trip
FROM {priced_trips} JOIN {bike_unit_economics} b ON bikeid = bike_id
GROUP BY from_station_id
