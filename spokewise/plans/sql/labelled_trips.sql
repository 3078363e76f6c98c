-- Every trip with its finite duration, its calendar groups and its Russian labels.
WITH placed AS (
    SELECT *,
        CASE WHEN isfinite(tripduration) THEN tripduration END AS finite_seconds,
        2025 - birthyear AS age_years,
        month(starttime) AS month_ord,
        isodow(starttime) AS weekday_ord,
        CASE WHEN month(starttime) IN (12, 1, 2) THEN 1
             WHEN month(starttime) <= 5 THEN 2
             WHEN month(starttime) <= 8 THEN 3
             ELSE 4 END AS season_ord,
        CASE WHEN hour(starttime) BETWEEN 5 AND 11 THEN 1
             WHEN hour(starttime) BETWEEN 12 AND 16 THEN 2
             WHEN hour(starttime) BETWEEN 17 AND 21 THEN 3
             ELSE 4 END AS period_ord
    FROM trips
)
SELECT *,
    ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь',
     'Октябрь', 'Ноябрь', 'Декабрь'][month_ord] AS month_ru,
    ['Зима', 'Весна', 'Лето', 'Осень'][season_ord] AS season_ru,
    ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота',
     'Воскресенье'][weekday_ord] AS day_of_week_ru,
    ['Утро (5:00-11:59)', 'День (12:00-16:59)', 'Вечер (17:00-21:59)',
     'Ночь (22:00-4:59)'][period_ord] AS time_period,
    ['До 18 лет', '18-24 года', '25-34 года', '35-44 года', '45-54 года', '55-64 года', '65+ лет']
        [1 + len([age FOR age IN [18, 25, 35, 45, 55, 65] IF age <= age_years])] AS age_group_ru,
    CASE usertype WHEN 'Subscriber' THEN 'Подписчик' WHEN 'Customer' THEN 'Клиент'
        ELSE 'Неизвестно' END AS usertype_ru,
    CASE gender WHEN 'Male' THEN 'Мужской' WHEN 'Female' THEN 'Женский'
        ELSE 'Не указан' END AS gender_ru,
    coalesce(usertype = 'Subscriber', false)::INT AS is_subscriber
FROM placed
