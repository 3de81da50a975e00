"""The warehouse storage layer: tables, quarantine tables and catalog entries."""

from rinkhouse.warehouse.table import BASE, PART, DuplicateKeyError, Table
from rinkhouse.warehouse.warehouse import Warehouse, save_dataset

__all__ = ["BASE", "PART", "DuplicateKeyError", "Table", "Warehouse", "save_dataset"]
