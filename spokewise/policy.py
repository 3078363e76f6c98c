"""Business rule configuration: cleaning thresholds, tariffs, fleet categories and costs.

Each job takes the rules it needs as arguments, defaulting to the current values. Use
``dataclasses.replace`` to override a value. Monetary amounts are in dollars.
"""

from __future__ import annotations

from dataclasses import dataclass

from spokewise.errors import InputError

DAYS_PER_YEAR = 365.25
DAYS_PER_BILLING_MONTH = 30
REPORT_YEAR = 2025
FEED_YEARS = ("2023", "2024", "2025")


@dataclass(frozen=True)
class CleaningRules:
    """Ride duration bounds: shorter rides are false starts, longer ones are unreturned bikes."""

    min_seconds: float = 180
    max_seconds: float = 86_400
    off_station_label: str = "Вне станции"


@dataclass(frozen=True)
class Fare:
    """Per-trip pricing for one rider type.

    ``brackets`` lists ``(max minutes, overtime fee)`` in ascending order. Beyond the last
    bracket, each full or partial block of ``block_minutes`` adds ``block_fee`` to its fee.
    """

    base: float
    brackets: tuple[tuple[float, float], ...]
    block_fee: float
    block_minutes: float = 30


@dataclass(frozen=True)
class TariffEra:
    """Fares for trips that start within ``years`` (first and last, inclusive)."""

    name: str
    customer: Fare
    subscriber: Fare
    years: tuple[int, int] | None = None


@dataclass(frozen=True)
class Subscription:
    """A recurring fee billed every ``period_months`` during ``years``."""

    name: str
    fee: float
    period_months: int
    years: tuple[int, int]

    @property
    def periods(self) -> int:
        first_year, last_year = self.years
        return -(-(last_year - first_year + 1) * 12 // self.period_months)


@dataclass(frozen=True)
class Tariff:
    """All fares and fees. Trips outside every dated era fall back to ``standing_era``."""

    # Default prices: day passes, overtime fees and subscriptions.
    dated_eras: tuple[TariffEra, ...] = (
        TariffEra(
            "early",
            customer=Fare(7.0, ((30, 0.0), (60, 2.0), (90, 6.0)), block_fee=8.0),
            subscriber=Fare(0.0, ((30, 0.0), (60, 1.5), (90, 4.5)), block_fee=6.0),
            years=(2013, 2015),
        ),
    )
    standing_era: TariffEra = TariffEra(
        "late",
        customer=Fare(9.95, ((30, 0.0),), block_fee=3.0),
        subscriber=Fare(0.0, ((180, 0.0),), block_fee=3.0),
    )
    summer_factor: float = 1.2
    winter_factor: float = 0.8
    subscriptions: tuple[Subscription, ...] = (
        Subscription("early", fee=75.0, period_months=12, years=(2013, 2015)),
        Subscription("late", fee=9.95, period_months=1, years=(2016, 2019)),
    )


@dataclass(frozen=True)
class LoadCategory:
    """Usage category for bikes with a trip count strictly above the fleet's ``above_quantile``."""

    label: str
    above_quantile: float | None
    price_factor: float
    lifespan_years: float
    maintenance_per_trip: float


@dataclass(frozen=True)
class FleetPolicy:
    """Bike classification rules and the purchase and operating costs of each category."""

    # Load categories in descending order of usage; the last one is the catch-all.
    categories: tuple[LoadCategory, ...] = (
        LoadCategory("Премиум (высокая нагрузка)", 0.75, 1.2, 1.5, 0.20),
        LoadCategory("Стандарт (средняя нагрузка)", 0.50, 1.0, 2.0, 0.15),
        LoadCategory("Эконом (низкая нагрузка)", 0.25, 0.8, 3.0, 0.10),
        LoadCategory("Низкоиспользуемый", None, 0.6, 3.0, 0.10),
    )
    long_trip_seconds: float = 1800
    wide_reach_quantile: float = 0.75
    subscriber_share: float = 0.7
    list_price: float = 554.995
    insurance_per_month: float = 5.0
    storage_per_month: float = 3.0
    marketing_share: float = 0.10

    @property
    def labels(self) -> list[str]:
        return [category.label for category in self.categories]

    @property
    def load_quantiles(self) -> list[float]:
        """The quantile thresholds between categories, in descending order of usage."""
        return [category.above_quantile for category in self.categories[:-1]]


@dataclass(frozen=True)
class FlatCostPolicy:
    """Uniform costs for all bikes, without categories or marketing costs."""

    list_price: float = FleetPolicy.list_price
    yearly_depreciation: float = 368.48
    maintenance_per_trip: float = 0.15
    insurance_per_month: float = FleetPolicy.insurance_per_month
    storage_per_month: float = FleetPolicy.storage_per_month


@dataclass(frozen=True)
class ScenarioGrid:
    """Parameter grid for the sensitivity analysis."""

    prices: tuple[float, ...] = tuple(
        FleetPolicy.list_price * factor for factor in (0.7, 1.0, 1.3)
    )
    trips_factors: tuple[float, ...] = (0.7, 1.0, 1.3)
    maintenance_costs: tuple[float, ...] = (0.10, 0.15, 0.20)
    lifespan_years: float = 2.0
    yearly_fixed_costs: float = 96.0


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for flagging dates whose demand is ``factor`` times above or below the baseline.

    The baseline uses peer dates: the same weekday in the ``weeks_around`` weeks before and after.
    """

    factor: float = 2.0
    weeks_around: int = 4
    min_peers: int = 4
    min_baseline: float = 1.0


@dataclass(frozen=True)
class ServiceHours:
    """Maintenance window constraints: ``hours_needed`` consecutive hours within a crew's shift."""

    hours_needed: int = 3
    shift_start: int = 8
    shift_end: int = 18

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.shift_start
            < self.shift_start + self.hours_needed
            <= self.shift_end
            <= 24
        ):
            raise InputError("the hours needed must fit into a shift within one day")

    @property
    def possible_starts(self) -> range:
        return range(self.shift_start, self.shift_end - self.hours_needed + 1)


@dataclass(frozen=True)
class PricingAssumptions:
    """Priors for customers' price elasticity.

    The spreads are standard deviations: of the elasticity around 0, and of each time slot's
    elasticity around that of the others. ``step`` is the multiplier adjustment for a slot whose
    gain is twice the average.
    """

    elasticity_spread: float = 2.0
    slot_spread: float = 0.3
    cost_per_trip: float = FlatCostPolicy.maintenance_per_trip
    step: float = 0.1
