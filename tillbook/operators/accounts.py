"""Account authentication, authorization, and requests to add or delete logins.

Logins and credentials are compared exactly, and nulls never match. Credentials are opaque values;
hash them before writing to these tables. A login may have multiple rows, so ``accounts`` is
always reduced to one row per join key before joining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.fields import equals_ignore_case
from tillbook.operators.joins import join_lookup
from tillbook.schemas import TEXT_WIDTHS

# Values of request_kind, matched case-insensitively.
ADD_REQUEST = "ADDUSER"
DELETE_REQUEST = "DELUSER"


def _any_admin() -> Column:
    return F.count_if("is_admin") > 0


def _filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(equals_ignore_case(F.col("request_kind"), kind))


def _rejection_reason() -> Column:
    """Return the first validation error for an add request, or null if it is valid."""
    errors = []
    for name in ("login", "credential"):
        errors.append(F.when(F.col(name).isNull(), f"{name} is missing"))
        errors.append(F.when(F.length(name) > TEXT_WIDTHS[name], f"{name} is too long"))
    is_mismatch = ~F.col("credential").eqNullSafe(F.col("credential_repeat"))
    return F.coalesce(*errors, F.when(is_mismatch, "the repeated credential differs"))


def accounts_with_login(accounts: DataFrame, login: str) -> DataFrame:
    """Return the account rows for ``login``, without credentials."""
    return accounts.filter(F.col("login") == login).select("login", "is_admin")


def accounts_except(accounts: DataFrame, login: str) -> DataFrame:
    """Return the account rows for all other logins, sorted by login and without credentials."""
    return (
        accounts.filter(F.col("login") != login)
        .select("login", "is_admin")
        .orderBy("login")
    )


def login_outcomes(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each attempt's ``outcome``, admin status, and the account row count for its login."""
    login_counts = accounts.groupBy("login").agg(F.count("*").alias("account_rows"))
    permissions = accounts.groupBy("login", "credential").agg(
        _any_admin().alias("is_admin")
    )
    attempts_with_counts = join_lookup(attempts, login_counts, ["login"], "left")
    joined = join_lookup(
        attempts_with_counts, permissions, ["login", "credential"], "left"
    )
    outcome = (
        F.when(F.col("account_rows").isNull(), "unknown_login")
        .when(F.col("is_admin").isNull(), "wrong_credential")
        .otherwise("accepted")
    )
    return joined.select(
        "attempt_id",
        F.coalesce("account_rows", F.lit(0)).alias("account_rows"),
        outcome.alias("outcome"),
        F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
    )


def denied_changes(
    entries: DataFrame, requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the sales entries and account requests whose author is not an administrator."""

    def to_changes(
        df: DataFrame, origin: str, id_col: str, author_col: str
    ) -> DataFrame:
        return df.select(F.lit(origin), id_col, author_col).toDF(
            "origin", "change_id", "author"
        )

    changes = to_changes(entries, "sale_entry", "entry_id", "entered_by").union(
        to_changes(requests, "account_request", "request_id", "requested_by")
    )
    permissions = accounts.groupBy(F.col("login").alias("author")).agg(
        _any_admin().alias("is_admin")
    )
    is_admin = F.col("is_admin")
    reason = F.when(is_admin.isNull(), "unknown_login").when(~is_admin, "not_admin")
    return (
        join_lookup(changes, permissions, ["author"], "left")
        .select(*changes.columns, reason.alias("reason"))
        .filter(known("reason"))
    )


def requested_accounts(requests: DataFrame) -> DataFrame:
    """Return an account row per add request, validating only the credential confirmation."""
    is_confirmed = F.col("credential") == F.col("credential_repeat")
    confirmed_requests = _filter_by_kind(requests, ADD_REQUEST).filter(is_confirmed)
    return confirmed_requests.select(
        "login", "credential", F.lit(False).alias("is_admin")
    )


def granted_accounts(requests: DataFrame) -> DataFrame:
    """Return a non-admin account row for each valid add request."""
    valid_requests = _filter_by_kind(requests, ADD_REQUEST).filter(
        _rejection_reason().isNull()
    )
    return valid_requests.select("login", "credential", F.lit(False).alias("is_admin"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid add requests, with a ``reason`` and without credentials."""
    return (
        _filter_by_kind(requests, ADD_REQUEST)
        .select(
            "request_id",
            "requested_at",
            "requested_by",
            "login",
            _rejection_reason().alias("reason"),
        )
        .filter(known("reason"))
    )


def logins_to_delete(requests: DataFrame) -> DataFrame:
    """Return the logins targeted by delete requests."""
    return _filter_by_kind(requests, DELETE_REQUEST).select("login")


def replay_requests(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the accounts after applying administrators' requests in chronological order.

    No sequential replay is needed, because only a login's latest delete matters. It removes the
    login's existing rows and all earlier additions, while later additions are retained.
    """
    admins = (
        accounts.filter("is_admin")
        .select(F.col("login").alias("requested_by"))
        .distinct()
    )
    authorized = join_lookup(requests, admins, ["requested_by"], "left_semi")
    sort_key = F.struct("requested_at", "request_id")
    latest_deletes = (
        _filter_by_kind(authorized, DELETE_REQUEST)
        .groupBy("login")
        .agg(F.max(sort_key).alias("deleted"))
    )
    retained_adds = join_lookup(
        _filter_by_kind(authorized, ADD_REQUEST), latest_deletes, ["login"], "left"
    ).filter(F.col("deleted").isNull() | (sort_key > F.col("deleted")))
    retained_accounts = join_lookup(accounts, latest_deletes, ["login"], "left_anti")
    return retained_accounts.unionByName(granted_accounts(retained_adds))
