"""Tariff rules as column expressions, so pricing needs no joins or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column, calendar, case_when
from spokewise.functions.numbers import finite_or_null, literal_at
from spokewise.policy import Fare, Tariff, TariffEra

CUSTOMER, SUBSCRIBER = "customer", "subscriber"


def is_customer(usertype: ColumnOrName = "usertype") -> Column:
    return as_column(usertype) == "Customer"


def is_subscriber(usertype: ColumnOrName = "usertype") -> Column:
    return as_column(usertype) == "Subscriber"


def payer(usertype: ColumnOrName = "usertype") -> Column:
    """Return the fare type. Any user type other than 'Customer' pays the subscriber fare."""
    return payer_name(is_customer(usertype))


def is_customer_fare(usertype: ColumnOrName = "usertype") -> Column:
    """Return a non-null customer fare flag, which is a cheaper grouping key than the payer name."""
    return as_column(usertype).eqNullSafe("Customer")


def payer_name(customer_flag: ColumnOrName = "customer") -> Column:
    return F.when(as_column(customer_flag), CUSTOMER).otherwise(SUBSCRIBER)


def tariff_era(tariff: Tariff) -> Column:
    return _value_by_era(tariff, lambda era: era.name)


def season_factor(tariff: Tariff) -> Column:
    factors = (float(tariff.winter_factor), 1.0, float(tariff.summer_factor), 1.0)
    return literal_at(factors, calendar.season("starttime"))


def base_fee(tariff: Tariff) -> Column:
    """Return the trip's base fee, before seasonal adjustment."""
    return _value_by_fare(tariff, lambda fare: float(fare.base))


def customer_base_fee(tariff: Tariff) -> Column:
    """Return the trip's base fee at the customer fare, regardless of the actual user type."""
    return _value_by_era(tariff, lambda era: float(era.customer.base))


def overtime_fee(tariff: Tariff) -> Column:
    """Return the overtime fee before seasonal adjustment, or null if the duration is not finite."""
    minutes = finite_or_null("tripduration") / 60

    def compute_fee(fare: Fare) -> Column:
        last_limit, last_fee = fare.brackets[-1]
        overage_fee = billable_blocks(minutes - last_limit, fare.block_minutes) * float(
            fare.block_fee
        )
        bracket_cases = [
            (minutes <= limit, float(amount)) for limit, amount in fare.brackets
        ]
        return case_when(bracket_cases, overage_fee + last_fee)

    return _value_by_fare(tariff, compute_fee)


def trip_price(tariff: Tariff) -> Column:
    """Return the total trip price, or null if the duration is not finite."""
    return (base_fee(tariff) + overtime_fee(tariff)) * season_factor(tariff)


def billable_blocks(
    overage_minutes: Column, block_minutes: float = Fare.block_minutes
) -> Column:
    """Round up to whole billing blocks. ``ceil`` alone would saturate at the maximum bigint."""
    blocks = overage_minutes / block_minutes
    return F.greatest(F.ceil(blocks), blocks)


def _value_by_era(tariff: Tariff, get_value: Callable[[TariffEra], object]) -> Column:
    year = F.year("starttime")
    era_cases = [
        (year.between(*era.years), get_value(era)) for era in tariff.dated_eras
    ]
    return case_when(era_cases, get_value(tariff.standing_era))


def _value_by_fare(tariff: Tariff, get_value: Callable[[Fare], object]) -> Column:
    customer_flag = is_customer()
    return _value_by_era(
        tariff,
        lambda era: F.when(customer_flag, get_value(era.customer)).otherwise(
            get_value(era.subscriber)
        ),
    )
