"""Boundary-value tests for the column expressions."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.functions import (
    bitsets,
    calendar,
    finance,
    geo,
    labels,
    numbers,
    pricing,
)
from spokewise.policy import Fare, Tariff, TariffEra
from spokewise.scaling.small import create_local_df
from tests.tables import at, make_dataframe, trip


def evaluate_expression(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        value
        for (value,) in create_local_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(spark, expression, schema, expected):
    assert evaluate_expression(spark, expression, schema, expected) == list(
        expected.values()
    )


def compute_prices(spark, rows, tariff=Tariff()):
    prices_df = make_dataframe(spark, "trips", rows).select(pricing.trip_price(tariff))
    return [price for (price,) in prices_df.collect()]


@pytest.mark.parametrize(
    ("start", "usertype", "price_by_minutes"),
    [
        ("2014-07-01", "Customer", {30: 8.4, 31: 10.8, 60: 10.8, 61: 15.6, 90: 15.6}),
        ("2014-07-01", "Customer", {91: 25.2, 120: 25.2, 121: 34.8}),
        ("2014-01-01", "Subscriber", {30: 0, 60: 1.2, 61: 3.6, 91: 8.4}),
        (
            "2017-04-01",
            "Customer",
            {-5: 9.95, 30: 9.95, 31: 12.95, 60: 12.95, 61: 15.95},
        ),
        ("2017-04-01", "Subscriber", {180: 0, 181: 3, 210: 3, 211: 6}),
        ("2012-04-01", "Customer", {10: 9.95}),
        ("2014-04-01", None, {45: 1.5}),
        ("2014-04-01", "Customer ", {45: 1.5}),
    ],
)
def test_trip_prices(spark, start, usertype, price_by_minutes):
    rows = [
        trip(start, minutes * 60, usertype=usertype) for minutes in price_by_minutes
    ]
    assert compute_prices(spark, rows) == pytest.approx(list(price_by_minutes.values()))


def test_price_is_null_unless_duration_is_finite(spark):
    rows = [
        trip(tripduration=value)
        for value in (None, math.nan, math.inf, -math.inf, 1.8e30)
    ]
    assert compute_prices(spark, rows) == [None, None, None, None, pytest.approx(3e27)]


def test_trip_price_with_custom_tariff(spark):
    per_minute_fare = Fare(1, ((0, 0),), block_fee=0.2, block_minutes=1)
    era = TariffEra("metered", per_minute_fare, per_minute_fare)
    tariff = replace(Tariff(), dated_eras=(), standing_era=era, summer_factor=2)
    assert compute_prices(spark, [trip("2014-07-01", 601)], tariff) == [
        pytest.approx(6.4)
    ]


def test_format_duration(spark):
    expected = {
        -90.5: "-90 сек",
        -0.5: "0 сек",
        59.9: "59 сек",
        60.0: "1 мин 0 сек",
        3599.0: "59 мин 59 сек",
        3600.0: "1 ч 0 мин",
        360_119.0: "100 ч 1 мин",
        math.nan: None,
        None: None,
    }
    assert_evaluates_to(spark, labels.format_duration("x"), "x double", expected)


def test_time_periods(spark):
    expected = {0: 4, 4: 4, 5: 1, 11: 1, 12: 2, 16: 2, 17: 3, 21: 3, 22: 4, None: None}
    assert_evaluates_to(spark, calendar.time_period("x"), "x int", expected)


def test_seasons(spark):
    expected = {2: 1, 3: 2, 5: 2, 6: 3, 8: 3, 9: 4, 11: 4, 12: 1}
    assert_evaluates_to(spark, calendar.season_of_month("x"), "x int", expected)


def test_age_groups(spark):
    expected = {-6: "До 18 лет", 17: "До 18 лет", 18: "18-24 года", 25: "25-34 года"}
    expected |= {64: "55-64 года", 65: "65+ лет", None: None}
    assert_evaluates_to(spark, labels.age_group_label("x"), "x int", expected)


def test_literal_at_returns_null_for_null_index(spark):
    assert_evaluates_to(
        spark,
        numbers.literal_at(["a", "b"], "x"),
        "x int",
        {1: "a", 2: "b", None: None},
    )
    null_index_df = spark.range(1).select(F.when(F.col("id") > 0, 1).alias("x"))
    assert null_index_df.select(numbers.literal_at(["a", "b"], "x")).first()[0] is None


def test_week_keys_match_strftime(spark):
    days = [date(2012, 12, 1) + timedelta(offset) for offset in range(3_000)]
    assert_evaluates_to(
        spark,
        calendar.week_key("x"),
        "x date",
        {day: day.strftime("%Y-W%W") for day in days},
    )


def test_timestamp_functions_ignore_dst_transitions(spark):
    dst_gap_time = at("2014-03-09 02:30:00.999")
    assert_evaluates_to(
        spark,
        calendar.format_timestamp("x"),
        "x timestamp_ntz",
        {dst_gap_time: "2014-03-09 02:30:00"},
    )
    assert_evaluates_to(
        spark,
        calendar.hour_start("x"),
        "x timestamp_ntz",
        {dst_gap_time: at("2014-03-09 02:00")},
    )
    durations = {(at("2014-03-09 01:30"), dst_gap_time): 3600.999}
    assert_evaluates_to(
        spark,
        calendar.seconds_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        durations,
    )


def test_whole_days_between_counts_full_24_hour_periods(spark):
    start = at("2013-06-27 23:00")
    expected = {
        (start, at("2013-06-28 01:00")): 0,
        (start, at("2013-06-28 22:59:59.999999")): 0,
        (start, at("2013-06-28 23:00")): 1,
    }
    days = calendar.whole_days_between("a", "b")
    assert_evaluates_to(spark, days, "a timestamp_ntz, b timestamp_ntz", expected)


def test_rounding_matches_numpy(spark):
    values = [number / 1000 for number in range(-3_005, 3_005, 10)]
    assert_evaluates_to(
        spark,
        numbers.round_half_even("x"),
        "x double",
        {x: np.round(x, 2) for x in values},
    )


def test_bitsets_count_distinct_ids_exactly(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 0, 1, 63, 63, 64, 2**63 - 1]
    ids_df = create_local_df(spark, [(value,) for value in ids], "id bigint")
    blocks_df = ids_df.groupBy(bitsets.id_block("id")).agg(
        F.bit_or(bitsets.id_bit("id")).alias("bits")
    )
    assert blocks_df.agg(bitsets.count_ids("bits")).first()[0] == 9


def test_distances(spark):
    meters_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    endpoints = [
        (0.0, 0.0, 1.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
    ]
    schema = "a double, b double, c double, d double"
    actual = evaluate_expression(
        spark, geo.distance_m("a", "b", "c", "d"), schema, endpoints
    )
    assert actual == pytest.approx(
        [meters_per_degree, meters_per_degree, 180 * meters_per_degree]
    )


def test_present_value_at_annuity_rate_equals_price(spark):
    payments = (1e-6, 0.5, 5.0, 5.0000001, 40.0, 500.0, 1e12)
    cases = [
        (500.0, payment, months)
        for payment in payments
        for months in (1, 2, 100, 5_000)
    ]
    rate_expr = finance.annuity_rate("price", "payment", "months")
    schema = "price double, payment double, months bigint"
    for (price, payment, months), rate in zip(
        cases, evaluate_expression(spark, rate_expr, schema, cases)
    ):
        present_value = sum(
            payment * math.exp(-k * math.log1p(rate)) for k in range(1, months + 1)
        )
        assert present_value == pytest.approx(price, rel=1e-7)
    assert_evaluates_to(
        spark,
        rate_expr,
        schema,
        {(500.0, 0.0, 3): None, (500.0, -1.0, 3): None, (9.0, 3.0, 3): 0.0},
    )
