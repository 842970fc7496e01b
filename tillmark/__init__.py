"""Incremental sales enrichment on Spark.

:func:`build` builds the tables of a :class:`Warehouse`, a :class:`Workflow` runs that build incrementally
using watermarks, and ``python -m tillmark`` exposes both on the command line.
"""

from tillmark.operators.changes import ChangeWindow
from tillmark.plans.snapshot import CatalogSources, Snapshot
from tillmark.plans.workflow import Workflow
from tillmark.session import session_builder
from tillmark.sources.warehouse import Warehouse

__all__ = [
    "CatalogSources",
    "ChangeWindow",
    "Snapshot",
    "Warehouse",
    "Workflow",
    "session_builder",
]
__version__ = "0.2.0"
