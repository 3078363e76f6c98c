"""Planning metrics for station maintenance and subscription targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import case_when, labels, alias_columns, pricing
from spokewise.functions.numbers import clamp, literal_at, percent
from spokewise.operators.stations import station_event_time, to_station_events
from spokewise.policy import ServiceHours, Tariff

TARGET_SUBSCRIBER_PCT = 80


def find_maintenance_windows(
    trips: DataFrame, service: ServiceHours = ServiceHours()
) -> DataFrame:
    """Find each station's lowest-traffic weekly maintenance window, taking the earliest on ties."""
    event_time = station_event_time()
    hour_of_week = (F.weekday(event_time) * 24 + F.hour(event_time)).alias("slot")
    visits_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "count")))
    weekly_traffic = (
        to_station_events(trips)
        .groupBy("station_id", hour_of_week)
        .count()
        .groupBy("station_id")
        .agg(*alias_columns(by_slot=visits_by_slot, visits=F.sum("count")))
    )

    start_slots = [
        day * 24 + hour for day in range(7) for hour in service.possible_starts
    ]
    window_slots = (F.col("slot") + hour for hour in range(service.hours_needed))
    window_visits = sum(
        F.coalesce(F.try_element_at("by_slot", slot), F.lit(0)) for slot in window_slots
    )
    best_windows = (
        weekly_traffic.withColumn("slot", F.explode(F.lit(start_slots)))
        .groupBy("station_id", "visits")
        .agg(F.min(F.struct(window_visits.alias("disturbed"), "slot")).alias("best"))
    )
    start_slot = F.col("best.slot")
    return best_windows.select(
        "station_id",
        *alias_columns(
            day_of_week_ru=literal_at(
                labels.WEEKDAYS, (start_slot / 24).cast("int") + 1
            ),
            from_hour=start_slot % 24,
            until_hour=start_slot % 24 + service.hours_needed,
            visits_in_window="best.disturbed",
            visits_pct=percent("best.disturbed", "visits"),
        ),
    )


def compute_subscriber_gap(
    trips: DataFrame,
    tariff: Tariff = Tariff(),
    target_pct: float = TARGET_SUBSCRIBER_PCT,
) -> DataFrame:
    """Compute the yearly gap between the subscriber share of trips and ``target_pct``.

    Reports the number of customer trips to convert, the revenue lost by charging that many average
    customer trips at subscriber prices, and the full-year subscriptions needed to break even.
    """
    price = pricing.trip_price(tariff)
    is_customer = pricing.is_customer()
    actual_fare_columns = {
        "is_subscriber": pricing.is_subscriber(),
        "is_customer": is_customer,
        "customer_price": F.when(is_customer, price),
    }
    yearly_stats = (
        trips.withColumns(actual_fare_columns)
        .withColumn("usertype", F.lit("Subscriber"))
        .groupBy(F.year("starttime").alias("year"))
        .agg(
            *alias_columns(
                trips=F.count("*"),
                subscriber_trips=F.count_if("is_subscriber"),
                customer_trips=F.count_if("is_customer"),
                loss_per_trip=F.coalesce(
                    F.avg(F.col("customer_price") - price), F.lit(0.0)
                ),
            )
        )
    )
    shortfall = F.ceil(F.col("trips") * target_pct / 100) - F.col("subscriber_trips")
    trips_to_convert = clamp(shortfall, 0, F.col("customer_trips"))
    fares_lost = trips_to_convert * F.col("loss_per_trip")
    return yearly_stats.select(
        "year",
        "trips",
        *alias_columns(
            subscriber_pct=percent("subscriber_trips", "trips"),
            trips_to_convert=trips_to_convert,
            fares_lost=fares_lost,
            subscriptions_to_break_even=F.try_divide(fares_lost, _yearly_fee(tariff)),
        ),
    )


def _yearly_fee(tariff: Tariff) -> Column:
    """Return the annualized subscription fee for ``year``, or null if none was offered."""
    fees = [
        (F.col("year").between(*offer.years), offer.fee * 12 / offer.period_months)
        for offer in tariff.subscriptions
    ]
    return case_when(fees, None)
