"""Registry of jobs by name, for the CLI and for schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cabtally import learning, plans, streaming
from cabtally.functions.times import HOUR
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE
from cabtally.streaming.alerts import EarlyAlerts, VendorSilences
from cabtally.streaming.arrival_order import ArrivalOrderReport, LiteralLongTripReport
from cabtally.streaming.cleaning import FirstArrivals, ReversalMatches
from cabtally.streaming.clock_guard import GuardedReports
from cabtally.streaming.late_trips import DroppedTotals, LateTrips
from cabtally.streaming.live_tables import AirportWaves, LiveReport, SlidingReport
from cabtally.streaming.replay import JobFactory
from cabtally.streaming.watermarked import WatermarkedReport

# Streaming jobs whose only input is a directory of feed messages, with their default settings.
FEED_JOBS: dict[str, JobFactory] = {
    "airport-report": partial(ArrivalOrderReport, rule=AIRPORT_RULE),
    "airport-with-grace": partial(WatermarkedReport, rule=AIRPORT_RULE, grace=HOUR),
    "airport-upsert": partial(LiveReport, rule=AIRPORT_RULE),
    "airport-waves": AirportWaves,
    "long-trip-report": partial(ArrivalOrderReport, rule=LONG_TRIP_RULE),
    "long-trip-report-literal": LiteralLongTripReport,
    "long-trip-with-grace": partial(WatermarkedReport, rule=LONG_TRIP_RULE, grace=HOUR),
    "long-trip-upsert": partial(LiveReport, rule=LONG_TRIP_RULE),
    "long-trip-sliding": partial(SlidingReport, rule=LONG_TRIP_RULE),
    "long-trip-early-alerts": EarlyAlerts,
    "guarded-reports": GuardedReports,
    "late-trips": LateTrips,
    "dropped-totals": DroppedTotals,
    "dedupe-trips": FirstArrivals,
    "reversal-matches": ReversalMatches,
    "vendor-silences": VendorSilences,
}


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the table jobs: public functions whose first parameters are `spark` and the data directory `sf_dir`."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, learning)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


def summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_output(job: Callable[..., DataFrame]) -> bool:
    """Check whether a job takes an `output` directory for writing its own files or tables."""
    return "output" in inspect.signature(job).parameters
