"""Job output storage: atomically published Parquet tables and CSV exports at fixed paths."""

from hazardlake.storage.exports import Export
from hazardlake.storage.layout import (
    Folder,
    Table,
    by_bucket,
    by_day,
    by_digits,
    by_month,
    by_text,
    by_time,
)
from hazardlake.storage.warehouse import Warehouse, Written

__all__ = [
    "Export",
    "Folder",
    "Table",
    "Warehouse",
    "Written",
    "by_bucket",
    "by_day",
    "by_digits",
    "by_month",
    "by_text",
    "by_time",
]
