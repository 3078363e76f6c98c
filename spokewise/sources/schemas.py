"""Declared schemas for all input tables, keyed by table name."""

from __future__ import annotations

Schema = dict[str, str]

TRIPS: Schema = {
    "trip_id": "bigint",
    "starttime": "timestamp_ntz",
    "stoptime": "timestamp_ntz",
    "bikeid": "bigint",
    "tripduration": "double",
    "from_station_id": "bigint",
    "from_station_name": "string",
    "to_station_id": "bigint",
    "to_station_name": "string",
    "usertype": "string",
    "gender": "string",
    "birthyear": "int",
}
RIDES: Schema = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "bigint",
    "end_station_name": "string",
    "end_station_id": "bigint",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
    "source_file": "string",
}
TABLES: dict[str, Schema] = {
    "trips": TRIPS,
    "trip_lines": {"line_no": "bigint", "line": "string"},
    "rides": RIDES,
    "ride_reissues": {**RIDES, "delivered_at": "timestamp_ntz"},
    "ride_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "header": "string",
        "line": "string",
    },
    "stations": {
        "station_id": "bigint",
        "station_name": "string",
        "latitude": "double",
        "longitude": "double",
        "docks": "int",
    },
    "fare_plans": {
        "plan_id": "bigint",
        "plan_name": "string",
        "customer_base": "double",
        "customer_free_minutes": "int",
        "subscriber_free_minutes": "int",
        "block_fee": "double",
        "summer_factor": "double",
        "winter_factor": "double",
    },
    "trial_periods": {
        "period_id": "bigint",
        "period_start": "timestamp_ntz",
        "period_end": "timestamp_ntz",
        "fare_multiplier": "double",
    },
    "trial_trips": {
        "trip_id": "bigint",
        "period_id": "bigint",
        "starttime": "timestamp_ntz",
        "tripduration": "double",
        "usertype": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
