"""Registry of the library's built-in queries and streaming jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coursepulse import plans, streaming
from coursepulse.streaming.counters import ActiveUsers, RenewedViewCounters, ViewTrend
from coursepulse.streaming.deduplication import UniqueCharges
from coursepulse.streaming.enrichment import NamedEvents, NamedPurchases
from coursepulse.streaming.matching import PurchaseMatches
from coursepulse.streaming.presence import OnlineUsers
from coursepulse.streaming.visits import Visits

Query = Callable[[SparkSession, str], DataFrame]

TABLE_STREAMS = {
    "active_users": ActiveUsers,
    "named_events": NamedEvents,
    "named_purchases": NamedPurchases,
    "online_users": OnlineUsers,
    "purchase_matches": PurchaseMatches,
    "unique_charges": UniqueCharges,
    "view_counters": RenewedViewCounters,
    "view_trend": ViewTrend,
    "visits": Visits,
}


def all_queries() -> dict[str, Query]:
    """Discover all public functions whose first parameters are `spark` and `data_dir`."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
