"""DuckDB SQL equivalents of the queries in ``tillbook.plans.accounts``."""

_VALID_ADD_PREDICATE = """lower(request_kind) = 'adduser' AND credential = credential_repeat
      AND length(login) <= 255 AND length(credential) <= 255"""

FIND_ACCOUNT = "SELECT login, is_admin FROM accounts WHERE login = 'chain_admin'"

ACCOUNTS_EXCEPT_LOGIN = """
SELECT login, is_admin FROM accounts WHERE login <> 'chain_admin' ORDER BY login"""

CHECK_LOGINS = """
SELECT attempt_id, count(a.login) AS account_rows,
       CASE WHEN count(a.login) = 0 THEN 'unknown_login'
            WHEN bool_or(a.credential = t.credential) THEN 'accepted'
            ELSE 'wrong_credential' END AS outcome,
       coalesce(bool_or(a.credential = t.credential AND a.is_admin), false) AS is_admin
FROM login_attempts t LEFT JOIN accounts a ON a.login = t.login
GROUP BY attempt_id"""

AUDIT_DENIED_CHANGES = """
SELECT *, CASE WHEN EXISTS (FROM accounts WHERE login = author) THEN 'not_admin'
               ELSE 'unknown_login' END AS reason
FROM (SELECT 'sale_entry' AS origin, entry_id AS change_id, entered_by AS author FROM sale_entries
      UNION ALL SELECT 'account_request', request_id, requested_by FROM account_requests)
WHERE NOT EXISTS (FROM accounts WHERE login = author AND is_admin)"""

ADD_ACCOUNTS = f"""
SELECT * FROM accounts
UNION ALL SELECT login, credential, false FROM account_requests WHERE {_VALID_ADD_PREDICATE}"""

DELETE_ACCOUNTS = """
SELECT * FROM accounts
ANTI JOIN (SELECT login FROM account_requests WHERE lower(request_kind) = 'deluser')
USING (login)"""

REPLAY_ACCOUNT_REQUESTS = f"""
WITH allowed AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn FROM account_requests
    WHERE requested_by IN (SELECT login FROM accounts WHERE is_admin)),
added AS (
    SELECT *, 0 AS turn FROM accounts
    UNION ALL SELECT login, credential, false, turn FROM allowed WHERE {_VALID_ADD_PREDICATE})
SELECT login, credential, is_admin FROM added a
WHERE NOT EXISTS (
    FROM allowed d
    WHERE lower(request_kind) = 'deluser' AND d.login = a.login AND d.turn > a.turn)"""
