"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the logins, credentials and corrupted lines.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import make_feature_row, get_week_date

STORE_IDS = [1, 1, 1, 2, 3, 4, 0, -5, 2**63 - 1, None]
DEPT_IDS = [1, 2, 3, 4, 5, None]
FRIDAYS = [get_week_date(week) for week in (0, 1, 2, 3, 5, 13, 26, 39, 52, 53, 54, 57)]
INVALID_DATES = [
    None,
    "",
    "8/1/2021",
    "08/01/21",
    "2021-01-08",
    "29/02/2021",
    "00/01/2021",
    "01/01/0000",
    " 08/01/2021",
    "08/01/2021 ",
    '"08/01/2021"',
    "٠٨/01/2021",
    "week 2, 2021",
    "-3028",
    "\\N",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
NON_FRIDAY_DATES = ["09/01/2021", "29/02/2020", "10/10/1582"]

INTEGER_STRINGS = [
    "+2",
    "007",
    "-0",
    "1.0",
    " 1",
    "",
    "x",
    "\\N",
    "٣",
    str(2**63),
    str(-(2**63)),
]
NUMERIC_STRINGS = [
    "1e3",
    "-.5",
    "5.",
    "+1.5E-2",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "NA",
]
NUMERIC_STRINGS += ["", "\\N", "$4", '"4"', "4 ", ".", "1_0", "1e"]
BOOLEAN_STRINGS = ["TRUE", "False", "yes", "t", "1", "", "\\N", "true ", "true\r"]

LOGINS = [
    "chain_admin",
    "Chain_Admin",
    "chain_admin ",
    "ann",
    "bo",
    'c",d',
    "o'neil",
    "",
    None,
]
LOGINS += ["caf\N{LATIN SMALL LETTER E WITH ACUTE}", "cafe\N{COMBINING ACUTE ACCENT}"]
LOGINS += ["\N{GRINNING FACE}" * 255]
CREDENTIALS = ["made-up-1", "made-up-2", "MADE-UP-1", "", None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "dept_sales": _generate_sales(rng),
        "store_features": _generate_features(rng),
        "stores": _generate_stores(),
        "accounts": _generate_accounts(rng),
        "sales_file_lines": _generate_lines(rng, "iidnf", 400),
        "features_file_lines": _generate_lines(rng, "id" + "n" * 9 + "f", 200),
        "stores_file_lines": _generate_lines(rng, "iti", 40),
        "sale_entries": _generate_entries(rng),
        "sales_corrections": _generate_corrections(rng),
        "account_requests": _generate_requests(rng),
        "login_attempts": [
            (
                n,
                _random_timestamp(rng),
                rng.choice([*LOGINS, "nobody"]),
                rng.choice(CREDENTIALS),
            )
            for n in range(150)
        ],
        "adhoc_queries": [(1, "SELECT * FROM stores"), (2, "DROP TABLE stores")],
    }


def _choose_value_or_edge_case(
    rng: Random, value, edge_cases: list, value_probability: float = 0.85
):
    return value if rng.random() < value_probability else rng.choice(edge_cases)


def _random_week_date(rng: Random) -> str | None:
    return _choose_value_or_edge_case(
        rng, rng.choice(FRIDAYS), [*INVALID_DATES, *NON_FRIDAY_DATES, "08/01/2021\n"]
    )


def _random_amount(rng: Random) -> float | None:
    return _choose_value_or_edge_case(
        rng, round(rng.uniform(-50, 900), 2), [None, None, 0.0, 1.005, 98765.43]
    )


def _random_flag(rng: Random) -> bool | None:
    return rng.choice([False, False, False, True, None])


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2021, 1, 30, 23, 30) + timedelta(hours=9 * rng.randrange(12))


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_sales_key(rng: Random) -> tuple:
    return rng.choice(STORE_IDS), rng.choice(DEPT_IDS), _random_week_date(rng)


def _generate_sales(rng: Random) -> list[tuple]:
    rows = [
        (*_random_sales_key(rng), _random_amount(rng), _random_flag(rng))
        for _ in range(900)
    ]
    return _add_duplicates(rng, rows) + [
        (10, 1, get_week_date(0), 80.0, False),
        (11, 1, get_week_date(0), None, True),
        (11, 1, get_week_date(1), None, False),
        # These sum to zero in decimal, but not in floating point.
        (12, 1, get_week_date(0), 0.1, True),
        (12, 1, get_week_date(1), 0.2, False),
        (12, 1, get_week_date(2), -0.3, False),
        (13, 1, None, 5.0, False),
        (13, 1, "", 7.0, True),
        *[(14, 1, week, 40.0, False) for week in FRIDAYS],
        *[(15, 1, week, 40.0, False) for week in FRIDAYS],
    ]


def _generate_features(rng: Random) -> list[tuple]:
    def random_measurement(low: float, high: float) -> float | None:
        return _choose_value_or_edge_case(rng, round(rng.uniform(low, high), 3), [None])

    rows = [
        make_feature_row(
            rng.choice([*STORE_IDS, 20]),
            _random_week_date(rng),
            temperature=random_measurement(-10, 90),
            fuel_price=_choose_value_or_edge_case(
                rng, random_measurement(2, 4), [-0.1, 0.0, 2.75]
            ),
            markdown1=rng.choice([None, None, 0.0, -3.0, 120.55]),
            markdown5=rng.choice([None, None, None, 0.01]),
            cpi=random_measurement(100, 200),
            unemployment=random_measurement(3, 9),
            is_holiday=_random_flag(rng),
        )
        for _ in range(250)
    ]
    # Constant values, plus one that equals the mean but would exceed it in floating point.
    boundary_rows = [
        make_feature_row(
            store, get_week_date(week), fuel_price=price, unemployment=0.7, cpi=1 / 3
        )
        for store in (10, 11, 12, 14)
        for week, price in enumerate([0.6, 0.7, 0.8])
    ]
    return _add_duplicates(rng, rows) + boundary_rows


def _generate_stores() -> list[tuple]:
    return [
        (1, "B", 150_000),
        (1, "A", 120_000),
        (2, "A", 100_000),
        (2, "A", 100_000),
        (3, None, 99_999),
        (3, "a", 99_999),
        (4, None, 200_000),
        (0, "C", 0),
        (11, "C", 10),
        (14, "A", 500),
        (15, "A", 500),
        (30, "C", None),
        (None, "A", 300_000),
    ]


def _generate_accounts(rng: Random) -> list[tuple]:
    rows = [
        (rng.choice(LOGINS), rng.choice(CREDENTIALS), _random_flag(rng))
        for _ in range(30)
    ]
    return [("chain_admin", "made-up-1", True), *_add_duplicates(rng, rows)]


def _random_field(rng: Random, field_type: str) -> str:
    value, edge_cases = {
        "i": (str(rng.randint(1, 4)), INTEGER_STRINGS),
        "d": (rng.choice(FRIDAYS), [*INVALID_DATES[1:], *NON_FRIDAY_DATES, "é" * 300]),
        "n": (f"{rng.uniform(0, 99):.2f}", NUMERIC_STRINGS),
        "f": (rng.choice(["true", "FALSE"]), BOOLEAN_STRINGS),
        "t": (rng.choice("ABC"), ["", "\\N", "big", " A", "\N{GRINNING FACE}!"]),
    }[field_type]
    return _choose_value_or_edge_case(rng, value, edge_cases)


def _fields(rng: Random, field_types: str) -> list[str]:
    fields = [_random_field(rng, field_type) for field_type in field_types]
    malformed_rows = [[], fields[:2], fields[:-1], [*fields, ""], [*fields, "a", "b"]]
    return _choose_value_or_edge_case(rng, fields, malformed_rows)


def _generate_lines(rng: Random, field_types: str, count: int) -> list[tuple]:
    files = ["north.csv", "south east+1.csv"]
    return [
        (n, rng.choice(files), ",".join(_fields(rng, field_types)))
        for n in range(count)
    ]


def _generate_entries(rng: Random) -> list[tuple]:
    def generate_entry_text() -> str | None:
        separator = _choose_value_or_edge_case(
            rng, rng.choice([" ", ",", " ,, "]), ["\t", "\N{NO-BREAK SPACE}"]
        )
        line = separator.join(_fields(rng, "iidnf"))
        return _choose_value_or_edge_case(
            rng, line, [None, f" {line}", f"{line} ", f"{line}\n"]
        )

    return [
        (
            n,
            _random_timestamp(rng),
            rng.choice([*LOGINS, "nobody"]),
            generate_entry_text(),
        )
        for n in range(300)
    ]


def _generate_corrections(rng: Random) -> list[tuple]:
    keys = [_random_sales_key(rng) for _ in range(60)]
    rows = [
        (
            n,
            _random_timestamp(rng),
            *rng.choice(keys),
            _random_amount(rng),
            _random_flag(rng),
            n % 4 == 0,
        )
        for n in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_requests(rng: Random) -> list[tuple]:
    def generate_request(request_id: int) -> tuple:
        request_type = _choose_value_or_edge_case(
            rng, "ADDUSER", ["adduser", "DELUSER", "DelUser", " DELUSER", None], 0.7
        )
        credential = _choose_value_or_edge_case(
            rng, "made-up-3", [*CREDENTIALS, "x" * 255, "x" * 256], 0.6
        )
        return (
            request_id,
            _random_timestamp(rng),
            _choose_value_or_edge_case(rng, "chain_admin", LOGINS, 0.7),
            request_type,
            rng.choice([*LOGINS, "new", "y" * 256]),
            credential,
            _choose_value_or_edge_case(rng, credential, CREDENTIALS),
        )

    return [generate_request(request_id) for request_id in range(90)]
