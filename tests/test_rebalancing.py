"""Tests that rebalancing plans clear every surplus with near-optimal total distance."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from spokewise.operators import transport
from spokewise.plans.stations import station_rebalancing_plan
from tests import tables


def haversine_km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, a), map(math.radians, b)
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6371.0088
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def min_assignment_km(surplus, coordinates):
    """Return the minimum total distance to assign surplus bikes to deficits (Hungarian method)."""
    sources = list((+surplus).elements())
    sinks = list((-surplus).elements())
    cost = np.array(
        [[haversine_km(coordinates[a], coordinates[b]) for b in sinks] for a in sources]
    )
    size = len(sources)
    row_potential = np.zeros(size)
    column_potential = np.zeros(size + 1)
    matched_row = np.full(size + 1, -1)
    for source in range(size):
        matched_row[size], column = source, size
        slack = np.full(size, np.inf)
        predecessor = np.full(size, size)
        visited = np.zeros(size + 1, bool)
        while matched_row[column] >= 0:
            visited[column] = True
            reduced_cost = (
                cost[matched_row[column]]
                - row_potential[matched_row[column]]
                - column_potential[:size]
            )
            improved = ~visited[:size] & (reduced_cost < slack)
            slack[improved], predecessor[improved] = reduced_cost[improved], column
            column = np.where(visited[:size], np.inf, slack).argmin()
            delta = slack[column]
            row_potential[matched_row[visited]] += delta
            column_potential[visited] -= delta
            slack[~visited[:size]] -= delta
        while column != size:
            matched_row[column], column = (
                matched_row[predecessor[column]],
                predecessor[column],
            )
    return sum(cost[matched_row[sink], sink] for sink in range(size))


def assert_valid_plan(spark, data_dir, max_detour):
    coordinates = {
        row["station_id"]: (row["latitude"], row["longitude"])
        for row in tables.read(data_dir, "stations")
        if None not in (row["latitude"], row["longitude"])
        and abs(row["latitude"]) <= 90
    }
    surplus = defaultdict(Counter)
    for row in tables.read(data_dir, "trips"):
        if (
            row["from_station_id"] in coordinates
            and row["to_station_id"] in coordinates
        ):
            surplus[row["starttime"].date()][row["from_station_id"]] -= 1
            surplus[row["starttime"].date()][row["to_station_id"]] += 1
    optimal_km = sum(
        min_assignment_km(daily_surplus, coordinates)
        for daily_surplus in surplus.values()
    )

    moves = station_rebalancing_plan(spark, data_dir, max_detour).collect()
    assert len({move[:3] for move in moves}) == len(moves)
    for day, origin, destination, bikes, distance in moves:
        assert 0 < bikes <= min(surplus[day][origin], -surplus[day][destination])
        expected_distance = haversine_km(coordinates[origin], coordinates[destination])
        assert distance == pytest.approx(expected_distance, 1e-9)
        surplus[day].update({origin: -bikes, destination: bikes})
    assert not any(
        remaining
        for daily_surplus in surplus.values()
        for remaining in daily_surplus.values()
    )
    assert sum(
        move.bikes * move.distance_km for move in moves
    ) <= optimal_km * max_detour * (1 + 1e-9)


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir", "empty_dir"])
def test_plans_are_complete_and_near_optimal(spark, request, source):
    assert_valid_plan(spark, request.getfixturevalue(source), 1.2)


def test_plan_is_optimal_when_no_detour_is_allowed(spark, sample_dir):
    assert_valid_plan(spark, sample_dir, 1.0)


def test_plan_meets_detour_limit_where_greedy_matching_fails(
    spark, tmp_path, as_if_huge
):
    offsets = [0.0, 1.0]
    for _ in range(4):
        offsets += [offset + 1.99 * offsets[-1] for offset in offsets]
    stations = [
        tables.station(n, 0.0, offset / 1_000) for n, offset in enumerate(offsets)
    ]
    trips = [
        tables.trip(from_station_id=n, to_station_id=n + 1) for n in range(0, 32, 2)
    ]
    assert_valid_plan(
        spark, tables.write(tmp_path, trips=trips * 3, stations=stations), 1.2
    )


def test_blockwise_distance_matrix_gives_same_plan_cost(monkeypatch):
    rng = random.Random(5)
    amounts = [rng.randrange(1, 10**9) for _ in range(25)]
    daily_surplus = pa.table(
        {
            "plan_date": [date(2017, 4, 5)] * 50,
            "station_id": range(50),
            "surplus": [*amounts, *(-amount for amount in amounts)],
            "latitude": [rng.random() for _ in range(50)],
            "longitude": [rng.random() for _ in range(50)],
        }
    )
    full_matrix_plan = transport.plan_day(daily_surplus, 1.0).to_pydict()
    monkeypatch.setattr(transport, "MAX_CELLS", 60)
    blockwise_plan = transport.plan_day(daily_surplus, 1.0).to_pydict()
    assert sum(blockwise_plan["bikes"]) == sum(amounts)
    costs = [
        np.dot(plan["bikes"], plan["angle"])
        for plan in (full_matrix_plan, blockwise_plan)
    ]
    assert costs[0] == pytest.approx(costs[1])
