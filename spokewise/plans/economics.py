"""Bike revenue and costs: the two economics jobs and standalone queries for their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import (
    chart_series,
    economics,
    fleet_summary,
    revenue,
    stations,
)
from spokewise.plans import reports
from spokewise.policy import FlatCostPolicy, FleetPolicy, ScenarioGrid, Tariff
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.moments import correlations
from spokewise.session import run_concurrently
from spokewise.sources.outputs import Outputs, resolve_output_dir, publishing
from spokewise.sources.tables import read_table, read_trips


def bike_unit_economics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
    grid: ScenarioGrid = ScenarioGrid(),
    charts: bool = False,
) -> DataFrame:
    """Classify bikes, price their trips and compute per-bike profit and loss (P&L) and ROI.

    Writes the P&L statements, the category summary, the sensitivity analysis, a text report
    and, if ``charts`` is set, the data for every fleet chart, all from one scan of the trips.
    Returns the statements.
    """
    trips = read_trips(spark, data_dir, economics.REQUIRED_COLUMNS)
    statements = economics.compute_unit_economics(trips, tariff, fleet)
    categories = fleet_summary.by_category(statements).orderBy("category")
    scenarios = fleet_summary.scenarios(statements, grid).orderBy("scenario")
    with publishing(
        spark, resolve_output_dir(spark, output_dir, "economics")
    ) as outputs:
        metrics, *_ = run_concurrently(
            spark,
            lambda: fleet_summary.report_figures(statements, fleet, grid).collect(),
            lambda: outputs.write_csv("bike_economics_detailed", statements),
            lambda: outputs.write_summary("category_summary", categories),
            lambda: outputs.write_csv("sensitivity_analysis", scenarios),
        )
        outputs.write_text(
            "economics_report.txt", reports.economics_report(metrics, fleet)
        )
        if charts:
            _write_chart_data(outputs, statements, fleet)
    return statements


def flat_cost_economics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = Tariff(),
    costs: FlatCostPolicy = FlatCostPolicy(),
) -> DataFrame:
    """Compute per-bike P&L statements assuming uniform ownership and operating costs.

    Writes the statements, station activity, revenue by season and a text report with the
    revenue and cost breakdown. Returns the statements.
    """
    trips = read_trips(spark, data_dir, (*economics.REQUIRED_COLUMNS, "to_station_id"))
    station_names = read_table(
        spark, data_dir, "stations", ("station_id", "station_name")
    )
    with publishing(
        spark, resolve_output_dir(spark, output_dir, "flat-economics")
    ) as outputs:
        (bike_totals, season_totals), _ = run_concurrently(
            spark,
            lambda: _aggregate_by_bike_and_season(trips, tariff),
            lambda: outputs.write_csv(
                "station_activity", stations.compute_activity(trips, station_names)
            ),
        )
        statements = materialize(economics.flat_economics(bike_totals, tariff, costs))
        statements_with_price = statements.withColumn(
            "bike_price", F.lit(costs.list_price)
        )
        season_summary = revenue.summarize_seasons(season_totals).orderBy(
            F.desc("revenue")
        )
        kpis, breakdown, *_ = run_concurrently(
            spark,
            lambda: fleet_summary.headline(
                statements_with_price, season_totals
            ).first(),
            lambda: fleet_summary.money_structure(
                statements, economics.FLAT_COST_COLUMNS
            ).collect(),
            lambda: outputs.write_summary("seasonal_economics", season_summary),
            lambda: outputs.write_csv("bike_economics_detailed", statements),
        )
        outputs.write_text(
            "flat_cost_report.txt", reports.flat_cost_report(kpis, breakdown)
        )
    return statements


def category_summary(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Summarize profit, margin, ROI and utilization by load category."""
    return fleet_summary.by_category(_build_statements(spark, data_dir, tariff, fleet))


def category_flavor_summary(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Break down bike count and profit by load category and usage flavor."""
    statements = economics.compute_unit_economics(
        read_trips(spark, data_dir), tariff, fleet
    )
    return fleet_summary.by_category_and_flavor(statements)


def average_bike_statement(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return the fleet-wide mean of each P&L metric as a benchmark."""
    return fleet_summary.average_bike(_build_statements(spark, data_dir, tariff, fleet))


def sensitivity_grid(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
    grid: ScenarioGrid = ScenarioGrid(),
) -> DataFrame:
    """Compute the sensitivity of mean annual bike profit to price, load and maintenance cost."""
    return fleet_summary.scenarios(
        _build_statements(spark, data_dir, tariff, fleet), grid
    )


def economics_report(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
    grid: ScenarioGrid = ScenarioGrid(),
) -> DataFrame:
    """Return the economics report metrics in long format for dashboards."""
    return fleet_summary.report_figures(
        _build_statements(spark, data_dir, tariff, fleet), fleet, grid
    )


def fleet_headline(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return one KPI row: mean profit and margin, profitable share, payback and seasonality."""
    bike_totals, season_totals = _aggregate_by_bike_and_season(
        read_trips(spark, data_dir), tariff
    )
    return fleet_summary.headline(
        economics.build_statements(bike_totals, tariff, fleet), season_totals
    )


def revenue_cost_structure(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Break down fleet revenue and costs in dollars and as shares of the total."""
    return fleet_summary.money_structure(
        _build_statements(spark, data_dir, tariff, fleet)
    )


def bike_payback(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Compute each bike's payback period in months and whether it falls within its lifespan."""
    return economics.compute_payback(_build_statements(spark, data_dir, tariff, fleet))


def bike_internal_return(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Compute each bike's internal rate of return, for comparison across prices and lifespans."""
    return economics.compute_irr(_build_statements(spark, data_dir, tariff, fleet))


def station_profit_attribution(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Attribute fleet revenue, costs and profit to each trip's origin station."""
    trips = read_trips(spark, data_dir)
    statements = economics.compute_profit_and_loss(trips, tariff, fleet)
    return economics.profit_by_station(trips, statements, tariff)


def metric_correlations(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Compute pairwise correlations of the main per-bike metrics for a heat map."""
    statements = _build_statements(spark, data_dir, tariff, fleet)
    return correlations(statements, chart_series.CORRELATED_METRICS)


def category_profit_spread(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Summarize the profit distribution within each category for a box plot."""
    return chart_series.profit_boxes(_build_statements(spark, data_dir, tariff, fleet))


def average_bike_waterfall(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return the average bike's purchase price, revenues and costs as waterfall chart steps."""
    return chart_series.waterfall(_build_statements(spark, data_dir, tariff, fleet))


def category_radar_scores(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return five radar chart scores from 0 to 1 for every category except the least used."""
    return chart_series.radar_scores(
        _build_statements(spark, data_dir, tariff, fleet), fleet.labels[:-1]
    )


def roi_load_series(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return ROI and trip count per bike for a scatter plot."""
    return chart_series.return_by_load(
        _build_statements(spark, data_dir, tariff, fleet), fleet
    )


def category_profit_bubbles(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return bike count and mean profit per category for a bubble chart."""
    return chart_series.profit_bubbles(
        _build_statements(spark, data_dir, tariff, fleet)
    )


def _write_chart_data(
    outputs: Outputs, statements: DataFrame, fleet: FleetPolicy
) -> None:
    outputs.write_csv("roi_load_series", chart_series.return_by_load(statements, fleet))
    outputs.write_summaries(
        metric_correlations=correlations(statements, chart_series.CORRELATED_METRICS),
        category_profit_spread=chart_series.profit_boxes(statements),
        average_bike_waterfall=chart_series.waterfall(statements),
        category_radar_scores=chart_series.radar_scores(statements, fleet.labels[:-1]),
        category_profit_bubbles=chart_series.profit_bubbles(statements),
        category_flavor_summary=fleet_summary.by_category_and_flavor(statements),
    )


def _aggregate_by_bike_and_season(
    trips: DataFrame, tariff: Tariff
) -> tuple[DataFrame, DataFrame]:
    return revenue.aggregate_by_bike_and_season(
        trips, economics.profit_measures(tariff), tariff
    )


def _build_statements(
    spark: SparkSession, data_dir: str, tariff: Tariff, fleet: FleetPolicy
) -> DataFrame:
    return economics.compute_profit_and_loss(read_trips(spark, data_dir), tariff, fleet)
