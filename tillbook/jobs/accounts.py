"""Jobs that update the accounts table."""

from pyspark.sql import DataFrame

from tillbook.jobs.upkeep import delete_by_key
from tillbook.operators.accounts import (
    granted_accounts,
    logins_to_delete,
    rejected_requests,
    replay_requests,
)
from tillbook.schemas import ACCOUNTS
from tillbook.sources.tables import Batch
from tillbook.sources.warehouse import Warehouse

REJECTED_REQUESTS = "refused_account_requests"


def add_accounts(
    warehouse: Warehouse, requests: DataFrame, batch: Batch | None = None
) -> None:
    """Append a non-admin account per valid request, and record rejected requests with reasons."""
    rejected = rejected_requests(requests)
    warehouse.ensure(REJECTED_REQUESTS, rejected.schema).append(rejected, batch)
    warehouse.core_table(ACCOUNTS).append(granted_accounts(requests), batch)


def delete_accounts(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete all rows for each login named in a delete request."""
    delete_by_key(warehouse.core_table(ACCOUNTS), logins_to_delete(requests))


def apply_requests(warehouse: Warehouse, requests: DataFrame, batch: Batch) -> None:
    """Apply administrator add and delete requests in time order, atomically and exactly once."""
    accounts = warehouse.core_table(ACCOUNTS)
    accounts.rewrite(lambda existing: replay_requests(existing, requests), batch=batch)
