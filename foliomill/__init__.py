"""Ingest, refine and analyse daily equity-index portfolios with PySpark."""

from foliomill.jobs.chain import run_chain
from foliomill.jobs.landing import land
from foliomill.operators.refine import refine
from foliomill.operators.roles import ColumnRoles, discover_roles
from foliomill.session import build_session
from foliomill.sinks.refined import RefinedTable
from foliomill.sources.payloads import PORTFOLIO_FEED, QUOTE_FEED, Feed
from foliomill.streaming.refining import refine_new_files

__all__ = [
    "PORTFOLIO_FEED",
    "QUOTE_FEED",
    "ColumnRoles",
    "Feed",
    "RefinedTable",
    "build_session",
    "discover_roles",
    "land",
    "refine",
    "refine_new_files",
    "run_chain",
]
