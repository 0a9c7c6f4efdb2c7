"""Small synthetic feeds with many customers, for end-to-end datamart tests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from lendlake.plans.datamart import Datamart
from lendlake.plans.feature_joins import JOINED_FEEDS
from lendlake.plans.gold import gold_feature_store, gold_label_store
from lendlake.plans.silver import to_silver
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    UPLOAD_BATCH,
    Feed,
)
from tests.comparing import assert_same_rows
from tests.made_up import VALID_FINANCIALS

JAN, FEB = MONTHS = date(2023, 1, 1), date(2023, 2, 1)


class Stopped(Exception):
    """Simulates the application being killed."""


def stop(*arguments, **options):
    raise Stopped


def row(
    feed: Feed, customer_id: int | None, month: date = JAN, **overrides: str
) -> dict:
    """Build a valid row for a feed. The customer's loan is six months on book in January."""
    defaults = {
        ATTRIBUTES: {
            "full_name": f"Made Up {customer_id}",
            "age": "30",
            "occupation": "Clerk",
        },
        FINANCIALS: VALID_FINANCIALS,
        CLICKSTREAM: {"fe_1": str(customer_id or 0)},
        LOANS: {
            "loan_id": f"LN{(customer_id or 0) % 1000}",
            "loan_start_date": "2022-07-01",
            "due_amt": "10",
            "overdue_amt": str((customer_id or 0) % 3 * 10),
        },
    }
    key = {"customer_id": customer_id and str(customer_id), "snapshot_date": str(month)}
    return defaults[feed] | key | overrides


def feeds(customer_ids: Iterable[int]) -> dict[str, list[dict]]:
    keys = [(customer_id, month) for customer_id in customer_ids for month in MONTHS]
    return {f"raw_{feed.name}": [row(feed, *key) for key in keys] for feed in ALL_FEEDS}


def upload(file_id: int, feed: Feed, rows: list[dict], *extra_lines: str) -> dict:
    lines = [
        ",".join(f'"{record.get(name) or ""}"' for name in feed.columns)
        for record in rows
    ]
    content = "\n".join([",".join(feed.columns), *lines, *extra_lines])
    return {
        "file_id": file_id,
        "feed": feed.name,
        "file_name": str(file_id),
        "content": content,
    }


def assert_consistent_with_bronze(mart: Datamart) -> None:
    silver = {
        feed: to_silver(feed, mart.bronze(feed).read().drop(UPLOAD_BATCH))
        for feed in ALL_FEEDS
    }
    expected = {
        **{mart.silver(feed): df for feed, df in silver.items()},
        mart.feature_store: gold_feature_store(
            *map(silver.get, JOINED_FEEDS), skewed=False
        ),
        mart.label_store: gold_label_store(silver[LOANS], *mart.label_definition()),
    }
    for store, expected_df in expected.items():
        stored_rows = store.read().collect()
        assert_same_rows(stored_rows, expected_df.collect())
        assert sum(store.row_counts().values()) == len(stored_rows)
