-- Trips by year and season.
SELECT year(starttime)::INT AS year,
    nullif(count(*) FILTER (season_ord = 1), 0) AS winter,
    nullif(count(*) FILTER (season_ord = 2), 0) AS spring,
    nullif(count(*) FILTER (season_ord = 3), 0) AS summer,
    nullif(count(*) FILTER (season_ord = 4), 0) AS autumn
FROM {labelled_trips}
GROUP BY ALL
