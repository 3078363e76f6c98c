"""Builders for small test input tables. All rows are synthetic."""

import csv
import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokewise.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(start="2017-04-05 10:00", seconds=600, **overrides):
    """Build a trip row, defaulting to a subscriber riding bike 1 from station 1 to station 2."""
    return {
        "trip_id": 1,
        "starttime": at(start),
        "stoptime": at(start) + timedelta(seconds=seconds),
        "bikeid": 1,
        "tripduration": float(seconds),
        "from_station_id": 1,
        "from_station_name": "Mill Lane",
        "to_station_id": 2,
        "to_station_name": "Quay",
        "usertype": "Subscriber",
        "gender": "Female",
        "birthyear": 1990,
    } | overrides


def make_ride(ride_id="A", start="2024-05-06 10:00", seconds=600, **overrides):
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": at(start),
        "ended_at": at(start) + timedelta(seconds=seconds),
        "start_station_name": "Mill Lane",
        "start_station_id": 1,
        "end_station_name": "Quay",
        "end_station_id": 2,
        "member_casual": "member",
        "source_file": "2024/202405-rides.csv",
    } | overrides


def station(station_id, latitude, longitude):
    return {
        "station_id": station_id,
        "station_name": f"Station {station_id}",
        "latitude": latitude,
        "longitude": longitude,
        "docks": station_id if station_id < 5 else None,
    }


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write(folder, files=1, **tables):
    """Append rows to each named table in ``folder``, split across ``files`` new Parquet files."""
    for table_name, rows in tables.items():
        path = Path(folder, f"{table_name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            arrow_table = make_arrow_table(table_name, rows[file_index::files])
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def write_csv(path, rows):
    """Write the rows to a single CSV file, using the first row's column order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, rows[0].keys())
        writer.writeheader()
        writer.writerows(rows)


def read_csv(folder):
    """Read a CSV dataset without Spark, as an external consumer would."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


_STATION_NAMES = (
    *(None, "", "  ", "Quay", " Quay ", "QUAY", "Quay\t"),
    *('Mill, "Old"', "Площадь", "a\\", "a\r\nb"),
)
_USER_TYPES = (*["Subscriber"] * 4, "Customer", "Customer", "Customer ", None)
_STATION_IDS = (None, -1, 0, 1, 1, 1, 2, 2, 3, 4, 63, 64, 65, 700, 2**62)
_DURATIONS_SECONDS = (
    *(
        -90.5,
        -0.5,
        0,
        59,
        59.9,
        60,
        179.999,
        180,
        600,
        777.25,
        1800,
        1800.001,
        3599,
        3600,
        3601,
    ),
    *(5400, 5401, 7200, 7201, 10800, 10801, 86400, 86400.001, 900_000),
)
_NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)


def generate_edge_case_tables(seed=7):
    """Generate tables with many duplicate timestamps and IDs, and a third of trips on one bike."""
    rng = random.Random(seed)
    rides = _generate_edge_case_rides(rng, 240)
    delivery_times = ("2024-06-01", "2024-06-01 00:00:00.5", "2025-01-01")
    reissue_only_ride = make_ride("new", source_file="2026/only reissued.csv")
    return {
        "trips": _generate_edge_case_trips(rng, 420),
        "rides": rides,
        "ride_reissues": [
            row | {"delivered_at": at(rng.choice(delivery_times))}
            for row in [*_generate_edge_case_rides(rng, 60), reissue_only_ride]
            if row["source_file"] != "2023/202303-rides.csv"
        ],
        "stations": [
            station(1, 44.0, -33.0),
            station(2, 44.0, -33.0),
            station(3, 44.002, -33.001),
            station(4, None, -33.0),
            station(5, 44.1, -33.1),
            station(63, math.nan, 0.0),
            station(64, 0.0, 179.9995),
            station(65, 89.9999, 10.0),
            station(-1, 91.0, 0.0),
        ],
        "fare_plans": [
            dict(zip(TABLES["fare_plans"], plan, strict=True))
            for plan in [
                (1, "as today", 9.95, 30, 180, 3.0, 1.2, 0.8),
                (2, "nothing free", 0.0, 0, 0, 1.25, 1.5, 0.5),
                (3, "odd minutes", -1.0, -7, 31, 2.0, 1.0, 0.0),
                (4, "not a number", math.nan, 30, 30, 1.0, 1.0, 1.0),
                (5, "endless", 1.0, 30, 30, 1.0, math.inf, 1.0),
            ]
        ],
    }


def _random_timestamp(rng, dates):
    hours = rng.choice((0, 1, 2, 2.5, 4, 5, 12, 17, 22, 24, 168, 169))
    base_timestamp = at(rng.choice(dates)) + timedelta(hours=hours)
    return base_timestamp + timedelta(microseconds=rng.choice((0, 0, 0, -1, 1)))


def _random_bike_id(rng):
    return rng.choice((1, rng.choice((None, -64, 0, 2**63 - 1)), rng.randrange(58, 70)))


def _random_duration(rng, seconds):
    return rng.choice(
        (*[seconds] * 5, seconds + 60, 500, rng.choice(_NULL_AND_NON_FINITE_VALUES))
    )


def _generate_edge_case_trips(rng, count):
    # Cover year boundaries, a leap day, DST transitions and a year with no trips (2018).
    dates = (
        *(
            "2013-01-01",
            "2013-01-07",
            "2014-03-09",
            "2014-07-01",
            "2015-09-01",
            "2016-01-01",
        ),
        *(
            "2016-02-29",
            "2016-05-31",
            "2017-05-31",
            "2017-11-05",
            "2019-06-01",
            "2020-01-01",
        ),
    )
    rows = []
    for _ in range(count):
        seconds = rng.choice(_DURATIONS_SECONDS)
        rows.append(
            trip(
                _random_timestamp(rng, dates),
                seconds,
                trip_id=rng.choice((None, 5, *rng.sample(range(-20, 400), 8))),
                bikeid=_random_bike_id(rng),
                tripduration=_random_duration(rng, seconds),
                from_station_id=rng.choice(_STATION_IDS),
                from_station_name=rng.choice(_STATION_NAMES),
                to_station_id=rng.choice((*_STATION_IDS, 900)),
                to_station_name=rng.choice(_STATION_NAMES),
                usertype=rng.choice(_USER_TYPES),
                gender=rng.choice(("Male", "Male", "Female", "male", None)),
                birthyear=rng.choice(
                    (1888, 1960, 1961, 1990, 1990, 2000, 2001, 2007, 2008, 2031)
                ),
            )
        )
    trip_with_nulls = trip(
        bikeid=99, trip_id=None, tripduration=None, from_station_id=None, usertype=None
    )
    multi_origin_trips = [
        trip(bikeid=98, from_station_id=station_id) for station_id in range(20)
    ]
    return [*rows, *rows[:25], *multi_origin_trips, trip_with_nulls, trip(bikeid=97)]


def _generate_edge_case_rides(rng, count):
    dates = ("2023-01-01", "2023-03-12", "2023-11-05", "2024-06-01")
    files = (
        "2023/202303-rides.csv",
        "2024/a b%20.csv",
        "2024/A B%20.csv",
        "no folder",
        "",
    )
    coordinates = (
        *((44.0, -33.0), (44.001, -33.0005)),
        *((44.00269, -33.0), (43.99731, -33.0), (43.9973, -33.0)),
        *((0.0, -179.9995), (90.0, -170.0), (0.0, 0.0)),
        *((None, 1.0), (math.nan, 1.0), (44.0, 327.0)),
    )
    rows = []
    for _ in range(count):
        latitude, longitude = rng.choice(coordinates)
        row = make_ride(
            rng.choice(
                (
                    None,
                    "",
                    "a",
                    *(f"{number:X}" for number in rng.sample(range(120), 9)),
                )
            ),
            _random_timestamp(rng, dates),
            rng.choice(_DURATIONS_SECONDS),
            start_station_name=rng.choice((None, rng.choice(_STATION_NAMES))),
            start_station_id=rng.choice(_STATION_IDS),
            end_station_name=rng.choice(_STATION_NAMES),
            end_station_id=rng.choice(_STATION_IDS),
            start_lat=latitude,
            start_lng=longitude,
            member_casual=rng.choice(("member", "casual", "Member", None)),
            source_file=rng.choice(files),
        )
        rows.append(
            row | rng.choice(({"started_at": None}, {"ended_at": None}, *[{}] * 14))
        )
    return [
        *rows,
        *rows[:10],
        *(row | {"source_file": files[1]} for row in rows[10:20]),
    ]
