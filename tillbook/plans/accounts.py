"""Queries for authentication, permissions and account changes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import accounts as jobs
from tillbook.operators import accounts
from tillbook.plans.inputs import make_ingest_batch, prepare_working_warehouse
from tillbook.schemas import ACCOUNTS, ACCOUNT_REQUESTS, ENTRIES, LOGIN_ATTEMPTS
from tillbook.sources.datasets import read_table, read_tables

CHAIN_ADMIN = "chain_admin"


def find_account(
    spark: SparkSession, data_dir: str, login: str = CHAIN_ADMIN
) -> DataFrame:
    """Return the account rows matching ``login``."""
    return accounts.accounts_with_login(read_table(spark, data_dir, ACCOUNTS), login)


def accounts_except_login(
    spark: SparkSession, data_dir: str, login: str = CHAIN_ADMIN
) -> DataFrame:
    """Return all accounts except those matching ``login``, ordered by login."""
    return accounts.accounts_except(read_table(spark, data_dir, ACCOUNTS), login)


def check_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and admin status of each login attempt."""
    return accounts.login_outcomes(
        *read_tables(spark, data_dir, LOGIN_ATTEMPTS, ACCOUNTS)
    )


def audit_denied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales entries and account requests submitted without admin permissions."""
    tables = read_tables(spark, data_dir, ENTRIES, ACCOUNT_REQUESTS, ACCOUNTS)
    return accounts.denied_changes(*tables)


def add_accounts(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Apply all valid add requests and return the updated accounts table."""
    warehouse = prepare_working_warehouse(spark, data_dir, ACCOUNTS, at=at)
    requests = read_table(spark, data_dir, ACCOUNT_REQUESTS)
    jobs.add_accounts(warehouse, requests, make_ingest_batch(data_dir, "adds"))
    return warehouse.read(ACCOUNTS)


def delete_accounts(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Apply all delete requests and return the updated accounts table."""
    warehouse = prepare_working_warehouse(spark, data_dir, ACCOUNTS, at=at)
    jobs.delete_accounts(warehouse, read_table(spark, data_dir, ACCOUNT_REQUESTS))
    return warehouse.read(ACCOUNTS)


def replay_account_requests(
    spark: SparkSession, data_dir: str, at: str | None = None
) -> DataFrame:
    """Replay admin add and delete requests in time order and return the updated accounts table."""
    warehouse = prepare_working_warehouse(spark, data_dir, ACCOUNTS, at=at)
    requests = read_table(spark, data_dir, ACCOUNT_REQUESTS)
    jobs.apply_requests(
        warehouse, requests, make_ingest_batch(data_dir, ACCOUNT_REQUESTS)
    )
    return warehouse.read(ACCOUNTS)
