"""Load and merge helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hazardlake.jobs.raw_layer import BY_RUN_DATE
from hazardlake.operators.snapshots import filter_newer_than_stored
from hazardlake.runs import RunRange
from hazardlake.session import cached, run_in_parallel
from hazardlake.sources.responses import (
    LINEAGE_COLUMNS,
    REQUEST_COLUMNS,
    RESPONSE_ORDER,
    Responses,
)
from hazardlake.sources.text_feeds import rejected_lines, valid_lines
from hazardlake.storage import Table, Warehouse, Written


def get_rejects_table(table: Table) -> Table:
    """Return the table that stores the lines rejected while loading ``table``."""
    return Table(f"rejected/{table.name.partition('/')[2]}", BY_RUN_DATE)


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop the lineage columns that link each row to its source response."""
    return df.drop(*LINEAGE_COLUMNS)


@contextmanager
def validated(
    warehouse: Warehouse, responses: Responses, *feeds: str
) -> Iterator[Responses]:
    """Eagerly validate the responses of ``feeds`` and yield the usable ones, cached for reuse."""
    with cached(responses.usable(*feeds)) as usable_df:
        warehouse.report("responses", usable=usable_df.count())
        yield Responses(usable_df, validated=True)


@contextmanager
def not_overtaken(
    warehouse: Warehouse, ledger: Table, latest: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Drop responses older than their ledger entry, then record and yield the rest.

    ``latest`` must have one response per key. The ledger also tracks responses with no rows, so
    replaying an old run cannot restore data that they cleared.
    """
    if warehouse.exists(ledger):
        ledger_df = warehouse.read(ledger, near=latest)
        latest = filter_newer_than_stored(
            latest, ledger_df, keys, RESPONSE_ORDER, or_equal=True
        )
    with cached(latest):
        warehouse.replace_keys(
            ledger, latest.select(*keys, *RESPONSE_ORDER), latest.select(*keys)
        )
        yield latest


def upsert_new_entries(
    warehouse: Warehouse, ledger: Table, entries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert new or changed entries into the ledger by ``keys`` and return them.

    Unlike a high-water mark, a ledger also detects late-arriving data and changes from retries.
    """
    new_entries_df = warehouse.unseen(ledger, entries_df, entries_df.columns)
    return warehouse.replace_keys(
        ledger, new_entries_df, new_entries_df.select(*keys)
    ).read()


def load_lines(
    warehouse: Warehouse,
    table: Table,
    responses: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    request_columns: Sequence[str] = REQUEST_COLUMNS,
) -> Written:
    """Parse text responses once and write the lines to ``table`` or, if invalid, its rejects table.

    New rows replace existing rows that match on ``request_columns``, so reruns are idempotent and
    a late-arriving retry corrects an already loaded run.
    """
    request_keys_df = responses.select(*request_columns)
    with cached(parse(responses)) as parsed_df:
        written, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace_keys(
                table, valid_lines(parsed_df), request_keys_df
            ),
            lambda: warehouse.replace_keys(
                get_rejects_table(table), rejected_lines(parsed_df), request_keys_df
            ),
        )
    return written


def read_loaded_since(warehouse: Warehouse, table: Table, runs: RunRange) -> DataFrame:
    """Read rows from the start of ``runs`` onward, so replaying a run cannot revert newer data."""
    return warehouse.read(table).filter(RunRange(since=runs.since).covers("run_at"))


def merge_into_stored(
    warehouse: Warehouse,
    table: Table,
    seed_df: DataFrame,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge ``updates_df`` into ``table``, initializing it from the source table ``seed_df``.

    The first run copies the seed data as part of its merge; later runs rewrite only the affected
    partitions.
    """
    if warehouse.exists(table):
        warehouse.merge(table, merge_fn(seed_df.limit(0), updates_df), merge_fn)
    else:
        merged_count, _ = run_in_parallel(
            warehouse.spark,
            updates_df.count,
            lambda: warehouse.replace(table, merge_fn(seed_df, updates_df)),
        )
        warehouse.report(table.name, rows_merged=merged_count)
