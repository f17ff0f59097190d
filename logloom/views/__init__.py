"""Named SQL views over the usage table: eleven standard views, plus user-defined ones."""

from logloom.views.declaration import Days, Message, View, message_view
from logloom.views.registry import attach_usage_log, create_views, standard_views

__all__ = [
    "Days",
    "Message",
    "View",
    "attach_usage_log",
    "create_views",
    "message_view",
    "standard_views",
]
