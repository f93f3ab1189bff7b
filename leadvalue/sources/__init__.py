"""Reading inputs and storing results."""

from leadvalue.sources.catalog import Sources
from leadvalue.sources.keyed_table import KeyedTable
from leadvalue.sources.loader import load_table, save_table
from leadvalue.sources.workspace import Workspace

__all__ = ["KeyedTable", "Sources", "Workspace", "load_table", "save_table"]
