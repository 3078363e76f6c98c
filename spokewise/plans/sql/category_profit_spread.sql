-- A box plot of profit per category.
WITH boxed AS (
    SELECT category, profit,
        quantile_cont(profit, 0.25) OVER same AS q1,
        quantile_cont(profit, 0.5) OVER same AS median,
        quantile_cont(profit, 0.75) OVER same AS q3,
        1.5 * (q3 - q1) AS reach
    FROM {bike_unit_economics}
    WINDOW same AS (PARTITION BY category)
)
SELECT category, count(*) AS bikes, q1, median, q3,
    least(q1, min(profit) FILTER (profit >= q1 - reach)) AS whisker_low,
    greatest(q3, max(profit) FILTER (profit <= q3 + reach)) AS whisker_high,
    count(*) FILTER (profit < q1 - reach) AS low_outliers,
    count(*) FILTER (profit > q3 + reach) AS high_outliers
FROM boxed
GROUP BY category, q1, median, q3
