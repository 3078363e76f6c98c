-- Trips and trip revenue per season.
SELECT season_ru,
    count(*) AS trips,
    count(price) AS priced_trips,
    coalesce(sum(price), 0) AS revenue,
    avg(price) AS revenue_per_trip,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share_pct
FROM {priced_trips}
GROUP BY season_ru
