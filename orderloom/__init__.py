"""Customer and sales analytics for online marketplaces, on Spark."""

from orderloom.plans.batch import BatchResult, create_views, read_tables, run_batch
from orderloom.plans.mart import Mart
from orderloom.session import build_session
from orderloom.settings import Settings

__all__ = [
    "BatchResult",
    "Mart",
    "Settings",
    "build_session",
    "create_views",
    "read_tables",
    "run_batch",
]
