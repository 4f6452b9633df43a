"""Business rules for the two reports, shared by the batch, incremental and streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.times import HOUR, MINUTE, to_micros, trip_duration_micros
from cabtally.schema import column_names


class ReportRule(ABC):
    """Base rule: total qualifying trips per vendor and tumbling pickup window, then apply a reporting threshold."""

    name: ClassVar[str]
    file_name: ClassVar[str]
    total_column: ClassVar[str]
    schema: ClassVar[str]
    window: timedelta

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError(f"The window length must be positive, not {self.window}")

    @property
    def columns(self) -> list[str]:
        """The column names of the published report, starting with `vendor_id`."""
        return column_names(self.schema)

    @abstractmethod
    def counts(self) -> Column:
        """Return a predicate for trips that count toward the report."""

    @abstractmethod
    def contribution(self) -> Column:
        """Return the value that a qualifying trip adds to its window total."""

    @abstractmethod
    def is_reported(self, total: Column) -> Column:
        """Return a predicate for windows whose `total` meets the reporting threshold."""

    @abstractmethod
    def moves_clock(self) -> Column:
        """Return a predicate for streamed trips that advance the report's event time, closing earlier windows."""


@dataclass(frozen=True)
class AirportRule(ReportRule):
    """Sum passengers on airport flat-rate trips with at least `min_passengers`. One trip is enough for a report row."""

    rate_code: int = 2
    min_passengers: int = 2
    window: timedelta = HOUR

    name = "airport"
    file_name = "jfkTrips.csv"
    total_column = "passenger_total"
    schema = "vendor_id int, first_pickup_ts timestamp, last_dropoff_ts timestamp, passenger_total bigint"

    def has_rate(self) -> Column:
        return F.col("rate_code_id") == self.rate_code

    def has_party(self) -> Column:
        return F.col("passenger_count") >= self.min_passengers

    def counts(self) -> Column:
        return self.has_rate() & self.has_party()

    def contribution(self) -> Column:
        return F.col("passenger_count")

    def is_reported(self, total: Column) -> Column:
        return total.isNotNull()

    def moves_clock(self) -> Column:
        return self.counts()


@dataclass(frozen=True)
class LongTripRule(ReportRule):
    """Count long trips and report the windows in which a vendor has at least `min_trips`."""

    min_minutes: int = 20
    min_trips: int = 5
    window: timedelta = 3 * HOUR

    name = "long_trip"
    file_name = "largeTrips.csv"
    total_column = "trip_count"
    schema = "vendor_id int, trip_day date, trip_count bigint, first_pickup_ts timestamp, last_dropoff_ts timestamp"

    @property
    def min_micros(self) -> int:
        return to_micros(self.min_minutes * MINUTE)

    def counts(self) -> Column:
        return trip_duration_micros() >= self.min_micros

    def contribution(self) -> Column:
        return F.lit(1)

    def is_reported(self, total: Column) -> Column:
        return total >= self.min_trips

    def moves_clock(self) -> Column:
        return F.lit(True)


AIRPORT_RULE = AirportRule()
LONG_TRIP_RULE = LongTripRule()
REPORT_RULES = (AIRPORT_RULE, LONG_TRIP_RULE)


def union_per_report(
    build: Callable[[ReportRule], DataFrame], rules: Iterable[ReportRule] = REPORT_RULES
) -> DataFrame:
    """Call `build` for each rule and union the results, with `report_name` as the first column."""
    reports = [
        build(rule).select(F.lit(rule.name).alias("report_name"), "*") for rule in rules
    ]
    return reduce(DataFrame.unionByName, reports)


def select_by_report_rule(
    expr_fn: Callable[[ReportRule], Column], rules: Iterable[ReportRule] = REPORT_RULES
) -> Column:
    """Return a column that evaluates to `expr_fn(rule)` for the rule matching each row's `report_name`."""
    return F.coalesce(
        *[F.when(F.col("report_name") == rule.name, expr_fn(rule)) for rule in rules]
    )
