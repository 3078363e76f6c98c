"""Russian display labels for reports and exports.

Operators group by small integer codes and attach these labels after aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column, calendar, case_when
from spokewise.functions.numbers import finite_or_null, literal_at

# Calendar labels, each in calendar order.
MONTHS = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)
SEASONS = ("Зима", "Весна", "Лето", "Осень")
WEEKDAYS = (
    "Понедельник",
    "Вторник",
    "Среда",
    "Четверг",
    "Пятница",
    "Суббота",
    "Воскресенье",
)
TIME_PERIODS = (
    "Утро (5:00-11:59)",
    "День (12:00-16:59)",
    "Вечер (17:00-21:59)",
    "Ночь (22:00-4:59)",
)

# Rider labels. Age groups are keyed by exclusive upper bound, user types and genders by raw value.
AGE_GROUPS = {
    18: "До 18 лет",
    25: "18-24 года",
    35: "25-34 года",
    45: "35-44 года",
    55: "45-54 года",
    65: "55-64 года",
}
OLDEST_AGE_GROUP = "65+ лет"
USER_TYPES = {"Subscriber": "Подписчик", "Customer": "Клиент"}
UNKNOWN_USER_TYPE = "Неизвестно"
GENDERS = {"Male": "Мужской", "Female": "Женский"}
UNKNOWN_GENDER = "Не указан"

# Bike usage categories, in order of precedence.
LONG_TRIPS = "Длинные поездки"
WIDE_REACH = "Межстанционный"
SUBSCRIBER_BIKE = "Подписочный"
MIXED_USE = "Разнообразный"

# Placeholder for a rolled-up dimension in subtotal rows.
ALL = "all"


def lookup_label(
    value: ColumnOrName, labels: Mapping[str, str], default: str
) -> Column:
    """Map a value to its label by exact match. Null and unmatched values get the default."""
    value = as_column(value)
    return case_when([(value == key, label) for key, label in labels.items()], default)


def month_label(timestamp: ColumnOrName) -> Column:
    return literal_at(MONTHS, F.month(timestamp))


def season_label(timestamp: ColumnOrName) -> Column:
    return literal_at(SEASONS, calendar.season(timestamp))


def weekday_label(timestamp: ColumnOrName) -> Column:
    return literal_at(WEEKDAYS, F.weekday(timestamp) + 1)


def time_period_label(timestamp: ColumnOrName) -> Column:
    return literal_at(TIME_PERIODS, calendar.time_period(F.hour(timestamp)))


def age_years(birthyear: ColumnOrName, report_year: int) -> Column:
    return F.try_subtract(F.lit(report_year), birthyear)


def age_group_label(age: ColumnOrName) -> Column:
    age = as_column(age)
    cases = [(age < upper_bound, label) for upper_bound, label in AGE_GROUPS.items()]
    return case_when(cases, F.when(age.isNotNull(), OLDEST_AGE_GROUP))


def user_type_label(usertype: ColumnOrName) -> Column:
    return lookup_label(usertype, USER_TYPES, UNKNOWN_USER_TYPE)


def gender_label(gender: ColumnOrName) -> Column:
    return lookup_label(gender, GENDERS, UNKNOWN_GENDER)


def format_duration(seconds: ColumnOrName) -> Column:
    """Format a duration in its two largest units, e.g. hours and minutes; null if not finite."""
    total_seconds = finite_or_null(seconds).try_cast("long")

    def format_unit(
        unit_seconds: int, suffix: str, modulus: int | None = None
    ) -> Column:
        remainder = total_seconds % modulus if modulus else total_seconds
        count = F.call_function("div", remainder, F.lit(unit_seconds))
        return F.concat(count.cast("string"), F.lit(suffix))

    return (
        F.when(total_seconds < 60, format_unit(1, " сек"))
        .when(
            total_seconds < 3600,
            F.concat(format_unit(60, " мин "), format_unit(1, " сек", modulus=60)),
        )
        .otherwise(
            F.concat(format_unit(3600, " ч "), format_unit(60, " мин", modulus=3600))
        )
    )
