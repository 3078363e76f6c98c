-- Bikes observed and surviving at each age, by first year.
WITH lives AS (
    SELECT min(starttime) AS first_start, max(starttime) AS last_start,
        max(last_start) OVER () AS final_start
    FROM trips
    WHERE bikeid IS NOT NULL
    GROUP BY bikeid
), ages AS (
    SELECT year(first_start)::INT AS cohort_year,
        date_diff('month', first_start, last_start) AS reached,
        unnest(generate_series(0, date_diff('month', first_start, final_start)))::INT AS age_months
    FROM lives
)
SELECT cohort_year, age_months,
    count(*) AS observed_bikes,
    count(*) FILTER (age_months <= reached) AS surviving_bikes,
    100 * surviving_bikes / observed_bikes AS survival_pct
FROM ages
GROUP BY cohort_year, age_months
