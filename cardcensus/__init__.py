"""Population analytics for graded trading cards: load stored web pages into a warehouse and build reports."""

from cardcensus.session import build_session
from cardcensus.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
