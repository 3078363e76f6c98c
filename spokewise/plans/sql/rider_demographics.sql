-- Trips and trip length by age group, gender and user type.
SELECT age_group_ru, gender_ru, usertype_ru,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    avg(finite_seconds) / 60 AS avg_minutes,
    median(finite_seconds) / 60 AS median_minutes
FROM {labelled_trips}
GROUP BY age_group_ru, gender_ru, usertype_ru
