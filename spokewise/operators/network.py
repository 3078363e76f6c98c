"""Graph algorithms on the station network: PageRank, catchment zones and shortest paths.

Trips are aggregated to one link per route, and all later steps join and group these links. Each
step is materialized to keep query plans short and limit recomputation after an executor failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import alias_columns
from spokewise.functions.numbers import dot, total
from spokewise.operators.cleaning import is_plausible
from spokewise.operators.stations import (
    ROUTE_KEY,
    filter_known_routes,
    to_station_events,
)
from spokewise.policy import CleaningRules
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import is_broadcastable
from spokewise.scaling.ordered import get_slice_count
from spokewise.scaling.quantiles import exact_quantiles, value_counts
from spokewise.scaling.small import collect_bounded

DAMPING = 0.85
MIN_TRIPS_PER_LINK = 3
_ITERATIONS_PER_EXTRAPOLATION = 12


def compute_pagerank(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the weighted PageRank of every station, with a total error below ``tolerance``.

    Each station starts with a residual (``pending``) of 1, and each iteration propagates the
    fraction ``damping`` of it along outgoing links. A station's ``weight`` accumulates its
    residuals, and the scores are the normalized weights. Plain iteration would take over a hundred
    steps to converge, so every twelve steps the weights are extrapolated and iteration restarts
    from the remaining residual.
    """
    if not 0 <= damping < 1:
        raise InputError("the damping must be at least 0 and below 1")
    routes = _count_trips_by_route(filter_known_routes(trips))
    stations = materialize(_aggregate_station_traffic(routes))
    transitions = routes.join(
        stations, F.col("from_station_id") == F.col("station_id")
    ).select(
        *ROUTE_KEY, (damping * F.col("trips") / F.col("departures")).alias("share")
    )

    ranks = stations.select(
        "station_id", *alias_columns(weight=F.lit(0.0), pending=F.lit(1.0))
    )
    inflow = F.sum(F.col("share") * F.col("pending")).alias("pending")
    error = 1.0
    with _message_sender(transitions, stations) as send_messages:
        while error > tolerance * (1 - damping):
            residuals = [ranks]
            for _ in range(_ITERATIONS_PER_EXTRAPOLATION):
                residuals.append(materialize(send_messages(residuals[-1]).agg(inflow)))
            ranks, error = _extrapolate_ranks(residuals)

    score = F.col("weight") / ranks.agg(F.sum("weight")).scalar()
    return ranks.join(stations, "station_id").select(
        "station_id", score.alias("score"), "departures", "arrivals"
    )


def find_catchment_zones(trips: DataFrame) -> DataFrame:
    """Find the connected components formed by linking each station to its main destination.

    Every path ends in a cycle, and each zone contains exactly one. Pointer jumping resolves a chain
    of n stations in log n iterations: each station tracks a pointer (``ahead``) whose distance
    doubles every iteration, and the minimum station ID along that path (``lowest``).
    """
    routes = _count_trips_by_route(_exclude_round_trips(trips))
    route_order = F.when(F.col("departs"), F.struct(-F.col("trips"), "to_station_id"))
    stations = (
        to_station_events(routes)
        .groupBy("station_id")
        .agg(F.min_by("to_station_id", route_order).alias("main_destination"))
    )
    successor = F.coalesce("main_destination", "station_id")
    pointers = materialize(
        stations.withColumns({"ahead": successor, "lowest": F.col("station_id")})
    )
    while True:
        jump_targets = pointers.select(
            *alias_columns(ahead="station_id", further="ahead", zone="lowest")
        )
        updates = alias_columns(
            zone="zone", ahead="further", lowest=F.least("lowest", "zone")
        )
        pointers = materialize(
            pointers.drop("zone")
            .join(jump_targets, "ahead")
            .select(*stations.columns, *updates)
        )
        neighbours = pointers.select(
            *alias_columns(main_destination="station_id", next_zone="zone")
        )
        links = pointers.join(neighbours, "main_destination")
        if links.filter(F.col("zone") != F.col("next_zone")).isEmpty():
            break

    zones = pointers.groupBy("zone").agg(
        *alias_columns(zone_id=F.min("station_id"), zone_size=F.count("*"))
    )
    return pointers.join(zones, "zone").select(
        *stations.columns, "zone_id", "zone_size"
    )


def find_shortest_paths_from_hub(
    trips: DataFrame,
    rules: CleaningRules = CleaningRules(),
    min_trips: int = MIN_TRIPS_PER_LINK,
) -> DataFrame:
    """Find the minimum ride time and hop count from the busiest origin to every station.

    Routes with at least ``min_trips`` trips are links, weighted by median duration. Each iteration
    propagates distances only from the frontier of stations that just ``improved``.
    """
    valid_trips = _exclude_round_trips(trips).filter(
        is_plausible("tripduration", rules)
    )
    durations = value_counts(valid_trips, ROUTE_KEY, F.col("tripduration"))
    routes = materialize(
        exact_quantiles(
            durations, ROUTE_KEY, {"link_seconds": 0.5}, F.sum("rows").alias("trips")
        )
    )
    stations = materialize(_aggregate_station_traffic(routes))
    hub = (
        stations.orderBy(F.desc("departures"), "station_id")
        .limit(1)
        .select("station_id")
    )

    candidate_aggs = alias_columns(
        seconds=F.min(F.col("seconds") + F.col("link_seconds")),
        min_links=F.min("min_links") + 1,
    )
    # A station is first reached at its minimum hop count, so only its time can improve later.
    previous_seconds = F.min(F.when(F.col("improved").isNotNull(), F.col("seconds")))
    shortest_aggs = alias_columns(
        seconds=F.min("seconds"),
        min_links=F.min("min_links"),
        improved=~F.min("seconds").eqNullSafe(previous_seconds),
    )
    distances = hub.select(
        "*",
        *alias_columns(seconds=F.lit(0.0), min_links=F.lit(0), improved=F.lit(True)),
    )
    with _message_sender(
        routes.filter(F.col("trips") >= min_trips), stations
    ) as send_messages:
        while not (frontier := distances.filter("improved")).isEmpty():
            candidates = distances.unionByName(
                send_messages(frontier).agg(*candidate_aggs), allowMissingColumns=True
            )
            distances = materialize(
                candidates.groupBy("station_id").agg(*shortest_aggs)
            )
    return stations.join(distances, "station_id", "left").select(
        "station_id", hub.scalar().alias("hub_id"), "seconds", "min_links"
    )


def _exclude_round_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("from_station_id") != F.col("to_station_id"))


def _count_trips_by_route(trips: DataFrame) -> DataFrame:
    return materialize(trips.groupBy(*ROUTE_KEY).agg(F.count("*").alias("trips")))


def _aggregate_station_traffic(routes: DataFrame) -> DataFrame:
    is_departure = F.col("departs")
    count = F.col("trips")
    return (
        to_station_events(routes)
        .groupBy("station_id")
        .agg(
            *alias_columns(
                departures=total(F.when(is_departure, count)),
                arrivals=total(F.when(~is_departure, count)),
            )
        )
    )


@contextmanager
def _message_sender(
    links: DataFrame, stations: DataFrame
) -> Iterator[Callable[[DataFrame], GroupedData]]:
    """Yield a function that joins one row per station to its links and groups by destination.

    The links are repartitioned once and cached. If the stations are small enough to broadcast,
    the links are partitioned by destination so that an iteration needs no shuffle.
    """
    use_broadcast = is_broadcastable(stations)
    num_partitions = get_slice_count(links.sparkSession, links.count())
    links = links.repartition(
        num_partitions, "to_station_id" if use_broadcast else "from_station_id"
    ).cache()

    def send_messages(messages: DataFrame) -> GroupedData:
        outgoing = messages.withColumnRenamed("station_id", "from_station_id")
        incoming = links.join(
            F.broadcast(outgoing) if use_broadcast else outgoing, "from_station_id"
        )
        return incoming.groupBy(F.col("to_station_id").alias("station_id"))

    try:
        yield send_messages
    finally:
        links.unpersist()


def _extrapolate_ranks(residuals: Sequence[DataFrame]) -> tuple[DataFrame, float]:
    """Return each station's updated ``weight`` and ``pending`` residual, and the relative error.

    The error is the total absolute residual divided by the total weight. A weighted average of
    iterates has the same weighted average of their residuals. To guarantee progress, the
    least-squares combination is compared with plain iteration and the one with less error is used.
    """
    indexed = [
        residual.withColumn("number", F.lit(index))
        for index, residual in enumerate(residuals)
    ]
    residual_map = F.map_from_entries(F.collect_list(F.struct("number", "pending")))
    residual_array = F.transform(
        F.sequence(F.lit(0), F.lit(len(residuals) - 1)),
        lambda index: F.coalesce(F.try_element_at("by_number", index), F.lit(0.0)),
    )
    stations = materialize(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), indexed)
        .groupBy("station_id")
        .agg(*alias_columns(weight=F.sum("weight"), by_number=residual_map))
        .select("station_id", "weight", residual_array.alias("waves"))
    )

    def combine_residuals(coefficients: np.ndarray) -> dict[str, Column]:
        return {
            "weight": F.col("weight")
            + dot("waves", F.lit((1 - coefficients.cumsum()).tolist())),
            "pending": dot("waves", F.lit(coefficients.tolist())),
        }

    baseline_weights = np.eye(len(residuals))[-1]
    updates = [
        combine_residuals(baseline_weights),
        combine_residuals(_solve_extrapolation_weights(stations, baseline_weights)),
    ]
    error_aggs = (
        F.try_divide(F.sum(F.abs(update["pending"])), F.sum(update["weight"]))
        for update in updates
    )
    errors = [abs(error or 0.0) for error in stations.agg(*error_aggs).first()]
    best_index = int(np.nanargmin(errors))
    return (
        stations.select("station_id", *alias_columns(**updates[best_index])),
        errors[best_index],
    )


def _solve_extrapolation_weights(
    stations: DataFrame, baseline_weights: np.ndarray
) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the squared norm of the combined residual.

    This is reduced rank extrapolation (Sidi, 2008). It needs only the Gram matrix of the residuals
    in the ``waves`` column.
    """
    size = len(baseline_weights)
    inner_products = (
        stations.select("waves", F.posexplode("waves").alias("i", "a"))
        .select("i", "a", F.posexplode("waves").alias("j", "b"))
        .groupBy("i", "j")
        .agg(F.sum(F.col("a") * F.col("b")))
    )
    gram = np.zeros((size, size))
    for i, j, product in collect_bounded(
        inner_products, size * size, "products of waves"
    ):
        gram[i, j] = product
    if not gram.diagonal().all():
        return baseline_weights
    scale = gram.diagonal() ** -0.5
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-14 * np.eye(size), scale
    )
    return weights / weights.sum()
