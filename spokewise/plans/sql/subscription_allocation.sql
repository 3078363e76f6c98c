-- Subscription fees per bike.
WITH marked AS (
    SELECT *,
        usertype = 'Subscriber' AND year(starttime) BETWEEN 2013 AND 2015 AS is_early,
        usertype = 'Subscriber' AND year(starttime) BETWEEN 2016 AND 2019 AS is_late
    FROM trips
    WHERE bikeid IS NOT NULL
)
SELECT bikeid,
    count(*) AS total_trips,
    count(*) FILTER (is_early) AS early_trips,
    count(DISTINCT year(starttime)) FILTER (is_early) AS early_years,
    count(*) FILTER (is_late) AS late_trips,
    count(DISTINCT date_trunc('month', starttime)) FILTER (is_late) AS late_months,
    75e0 * early_years * early_trips / total_trips
        + 9.95e0 * late_months * late_trips / total_trips AS subscription_revenue
FROM marked
GROUP BY bikeid
