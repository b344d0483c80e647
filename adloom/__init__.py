"""Cross-platform advertising analytics on PySpark."""

from adloom.operators.star import Star
from adloom.session import build_session
from adloom.sources.feeds import FeedSpec
from adloom.sources.warehouse import Warehouse

__all__ = ["FeedSpec", "Star", "Warehouse", "build_session"]
__version__ = "0.2.0"
