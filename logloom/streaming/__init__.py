"""Streaming monitors, each of which consumes a stream and keeps one result table up to date."""

from logloom.streaming.activity import LevelCounts, RefusalAlerts, UserVisits
from logloom.streaming.catalog import SavedQueryCatalog
from logloom.streaming.feed import FeedHealth
from logloom.streaming.monitor import Monitor
from logloom.streaming.requests import FinishedCountQueries, StalledRequests

MONITORS = {
    "count_queries": FinishedCountQueries,
    "feed_health": FeedHealth,
    "level_counts": LevelCounts,
    "refusal_alerts": RefusalAlerts,
    "saved_query_catalog": SavedQueryCatalog,
    "stalled_requests": StalledRequests,
    "user_visits": UserVisits,
}

__all__ = [
    "MONITORS",
    "FeedHealth",
    "FinishedCountQueries",
    "LevelCounts",
    "Monitor",
    "RefusalAlerts",
    "SavedQueryCatalog",
    "StalledRequests",
    "UserVisits",
]
