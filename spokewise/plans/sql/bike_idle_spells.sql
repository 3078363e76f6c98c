-- Spells of a week or more between a bike's trips.
WITH starts AS (
    SELECT bikeid,
        max(max(greatest(starttime, stoptime))) OVER (
            PARTITION BY bikeid ORDER BY starttime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS idle_from,
        starttime AS idle_until
    FROM trips
    WHERE bikeid IS NOT NULL
    GROUP BY bikeid, starttime
)
SELECT *, (epoch_us(idle_until) - epoch_us(idle_from)) / 86400e6 AS idle_days
FROM starts
WHERE idle_days >= 7
