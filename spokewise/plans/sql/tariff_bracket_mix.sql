-- Fees and revenue by era, payer and length class.
SELECT tariff_era, payer,
    coalesce('up_to_' || [m FOR m IN [30, 60, 90, 180] IF trip_minutes <= m][1], 'over_180')
        AS bracket,
    count(*) AS trips,
    sum(base_fee) AS base_fees,
    sum(overtime_fee) AS overtime_fees,
    sum(price) AS revenue,
    100 * revenue / nullif(sum(revenue) OVER (PARTITION BY tariff_era), 0) AS revenue_share_pct
FROM {priced_trips}
WHERE price IS NOT NULL
GROUP BY tariff_era, payer, bracket
