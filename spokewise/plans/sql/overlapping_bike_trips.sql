-- Intervals of one bike that overlap others.
WITH intervals AS (
    SELECT bikeid, starttime, stoptime, count(*) AS source_rows
    FROM trips
    WHERE bikeid IS NOT NULL AND stoptime > starttime
    GROUP BY ALL
)
SELECT a.bikeid, a.starttime, a.stoptime, count(*) - 1 AS overlap_count, a.source_rows
FROM intervals a
JOIN intervals b ON a.bikeid = b.bikeid AND a.starttime < b.stoptime AND b.starttime < a.stoptime
GROUP BY ALL
HAVING overlap_count > 0
