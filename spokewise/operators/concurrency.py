"""Peak number of concurrent trips.

Concurrency is a running sum over start and stop events. To avoid a global sort, events are first
aggregated per minute to find the few minutes that could contain a daily peak. Only the events in
those minutes are then shuffled and sorted, partitioned by minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import calendar, explode_records, alias_columns
from spokewise.functions.numbers import total
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import broadcast_if_small


def compute_daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each active date's peak concurrency, earliest peak time and midnight concurrency."""
    event_columns = explode_records(
        {"at": "starttime", "change": F.lit(1)}, {"at": "stoptime", "change": F.lit(-1)}
    )
    events = (
        trips.filter(F.col("stoptime") > F.col("starttime"))
        .select(event_columns)
        .withColumn("minute", F.floor(calendar.epoch_second("at") / 60))
    )
    candidate_minutes = materialize(_find_candidate_peak_minutes(events))
    changes_by_timestamp = (
        events.join(broadcast_if_small(candidate_minutes), "minute")
        .groupBy(*candidate_minutes.columns, "at")
        .agg(F.sum("change").alias("change"))
    )
    running_change = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    daily_changes = (
        changes_by_timestamp.withColumn("rise", F.col("rise_before") + running_change)
        .groupBy("day", "day_change", "midnight_change")
        .agg(
            *alias_columns(
                rise=F.max("rise"), at=F.min_by("at", F.struct(-F.col("rise"), "at"))
            )
        )
    )
    return _with_concurrency_levels(daily_changes)


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that could contain a daily peak, with the day's net change before each.

    A minute's upper bound assumes that all of its starts precede its stops. The minute is pruned
    if that bound is below the concurrency at the end of another minute of the same ``day``.
    """
    event_time, change = F.col("at"), F.col("change")
    minute_totals = events.groupBy("minute").agg(
        *alias_columns(
            day=calendar.date_of(F.min(event_time)),
            change=F.sum(change),
            starts=F.count_if(change > 0),
            at_midnight=total(F.when(calendar.is_midnight(event_time), change)),
        )
    )
    day_window = Window.partitionBy("day")
    running_totals = minute_totals.withColumns(
        {
            "rise_before": F.sum(change).over(day_window.orderBy("minute")) - change,
            "day_change": F.sum(change).over(day_window),
            "midnight_change": F.sum("at_midnight").over(day_window),
        }
    )
    return (
        running_totals.withColumn(
            "reached", F.max(F.col("rise_before") + change).over(day_window)
        )
        .filter(F.col("rise_before") + F.col("starts") >= F.col("reached"))
        .select("minute", "rise_before", "day", "day_change", "midnight_change")
    )


def _with_concurrency_levels(daily_changes: DataFrame) -> DataFrame:
    """Convert daily net changes to absolute concurrency, filling in dates without events."""
    # The unpartitioned window is safe because there is only one row per date.
    date_window = Window.orderBy("day")
    dates = daily_changes.withColumns(
        {
            "closing": F.sum("day_change").over(date_window),
            "until": F.coalesce(F.lead("day").over(date_window) - 1, "day"),
        }
    ).withColumn("trip_date", F.explode(F.sequence("day", "until")))

    has_events = F.col("trip_date") == F.col("day")
    closing = F.col("closing")
    opening = closing - F.col("day_change")
    at_midnight = F.when(has_events, opening + F.col("midnight_change")).otherwise(
        closing
    )
    peak = F.when(has_events, opening + F.col("rise"))
    peak_at = F.when(peak > at_midnight, F.col("at")).otherwise(
        calendar.midnight_of("trip_date")
    )
    peak_columns = alias_columns(
        peak_underway=F.greatest(peak, at_midnight),
        peak_at=peak_at,
        underway_at_midnight=at_midnight,
    )
    return dates.select("trip_date", *peak_columns).filter(F.col("peak_underway") > 0)
