-- Every trip in readable form.
SELECT trip_id,
    strftime(starttime, '%Y-%m-%d %H:%M:%S') AS start_datetime,
    strftime(stoptime, '%Y-%m-%d %H:%M:%S') AS stop_datetime,
    CASE WHEN whole < 60 THEN printf('%d сек', whole)
         WHEN whole < 3600 THEN printf('%d мин %d сек', whole // 60, whole % 60)
         ELSE printf('%d ч %d мин', whole // 3600, whole // 60 % 60) END AS duration_readable,
    bikeid, from_station_name, to_station_name, from_station_id, to_station_id, usertype_ru,
    gender_ru, age_years, age_group_ru, day_of_week_ru, month_ru, season_ru, time_period,
    strftime(starttime, '%Y-%m') AS year_month
FROM (SELECT *, trunc(finite_seconds)::BIGINT AS whole FROM {labelled_trips})
