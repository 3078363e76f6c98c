"""Tests for running, stopping and resuming all jobs from Python and the CLI."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest

from spokewise import catalog, cli
from tests import tables


@pytest.fixture
def data_dir(tmp_path):
    rides = [tables.make_ride("long"), tables.make_ride("short", seconds=90)]
    tables.write_csv(tmp_path / "in" / "2024" / "202405-rides.csv", rides)
    trips = [
        tables.trip("2017-07-01"),
        tables.trip("2017-08-01"),
        tables.trip(bikeid=2),
    ]
    return tables.write(tmp_path / "in", trips=trips, rides=rides)


@pytest.fixture
def output_dir(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def command(spark, data_dir, output_dir):
    return lambda *args: cli.main(
        [*args, "--input", data_dir, "--output", str(output_dir)]
    )


def count_records_per_file(folder):
    counts = []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            counts.append(len(list(csv.DictReader(file))))
    return sorted(counts)


def test_invalid_input_aborts_all_jobs_before_writing(spark, tmp_path, output_dir):
    tables.write_csv(tmp_path / "2024" / "202405-rides.csv", [tables.make_ride()])
    tables.write_csv(tmp_path / "trips.csv", [{"trip_id": 1}])
    exit_code = cli.main(["run", "--input", str(tmp_path), "--output", str(output_dir)])
    assert exit_code == cli.BAD_INPUT
    assert not output_dir.exists()


def test_every_plan_is_listed_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed_plans = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_plans.keys() == catalog.discover_plans().keys()


def test_every_plan_is_documented():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    documented_plans = re.findall(
        r"^### (\w+)\n\n(.+)$", docs_path.read_text(encoding="utf-8"), re.MULTILINE
    )
    plans = catalog.discover_plans()
    descriptions = {
        name: catalog.get_description(plan).splitlines()[0]
        for name, plan in plans.items()
    }
    assert dict(documented_plans) == descriptions
