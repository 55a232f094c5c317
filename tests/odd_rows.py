"""Synthetic edge-case rows appended to the sample tables."""

from datetime import date, datetime
from math import inf, nan

from spendsift.schemas import BANK, FINANCE
from tests.support import transaction

FINANCE_HEADER = "Date,Transaction Description,Category,Amount,Type"
BANK_HEADER = "User ID,Date,Description,Amount,Transaction Type,Category,Account Name"


def bank_row(row_no, description="Corner Shop", category="Shopping", **others):
    """Build a raw bank feed row with valid defaults, overridden by ``others``."""
    fields = {
        "row_no": row_no,
        "user_id": 1.0,
        "txn_date": "3/4/2021",
        "description": description,
        "amount": 10.0,
        "txn_type": "debit",
        "category": category,
        "account_name": "Checking",
        "received_at": datetime(2021, 3, 7, 23, 59, 59),
    }
    return tuple((fields | others).values())


def finance_row(row_no, description="Corner Shop", category="Shopping", **others):
    """Build a raw finance feed row with valid defaults, overridden by ``others``."""
    fields = {
        "row_no": row_no,
        "txn_date": "2021-03-04",
        "description": description,
        "category": category,
        "amount": 10.0,
        "txn_type": "Expense",
    }
    return tuple((fields | others).values())


def _make_row_variants(make_row, first_id, **values_by_field):
    """Build one row per edge-case value, leaving all other fields at their defaults."""
    overrides = [
        {field: value} for field, values in values_by_field.items() for value in values
    ]
    return [
        make_row(first_id + index, **override)
        for index, override in enumerate(overrides)
    ]


def _make_edge_case_transactions(first_id, *categories):
    return _make_row_variants(
        transaction,
        first_id,
        description=[
            None,
            None,
            "",
            "null",
            "nan",
            "x",
            "ab s cd ab cd AB",
            ' "a", \\ b\r\nc ',
            "İİab",
            "～",
            "😀",
        ],
        amount=[nan, nan, inf, -inf, 0.0, -0.0, 1e-7, 0.1 + 0.2],
        account=[None, None, "", "null", f"only in {first_id}", "～", "😀"],
        txn_date=[date(1500, 2, 3), date(9999, 12, 31), date(2020, 2, 29)],
        source_name=[FINANCE, "third source"],
        category=categories,
    )


_BANK_DATES = [
    None,
    "",
    "2/30/2021",
    "13/1/2021",
    "03/04/2021",
    "3/4/21",
    " 3/4/2021",
    "3/4/2021\n",
    "1/1/0000",
]
_RAW_TEXTS = [
    None,
    "",
    "***",
    "İstanbul Café",
    "\N{KELVIN SIGN}iosk",
    "日本",
    "x" * 5_000 + " Gym",
    "CORNER\tshop!",
]

_UPLOADS = [
    (FINANCE, ""),
    (FINANCE, "\ufeff\r\n\n"),
    (FINANCE, FINANCE_HEADER),
    (FINANCE, "Date,Amount\n2021-03-04,$5\n"),
    (
        FINANCE,
        f'\ufeff\n{FINANCE_HEADER}\r\n\r\n2021-03-04," a,""b""\r\nc\\",NA, -1.5e2 ,Expense\r\n,,,,\r\n x',
    ),
    (
        FINANCE,
        f'{FINANCE_HEADER}\n"","null",N/A ,inf,"x"\n""\na,b,c,0x1p3,d\na,b,c,12d,d,spare\na,b,c,.5,d\n',
    ),
    (
        BANK,
        'Extra,"Account Name",Category,Transaction Type,Amount,Description,Date,User ID\n1,é,,x,5.,y,z,7\n',
    ),
    (
        BANK,
        f'{BANK_HEADER}\nabc,3/4/2021,"{"long, " * 3_000}","1,000",debit,None,<NA>\n',
    ),
    (BANK, BANK_HEADER.lower() + "\n1,2,3,4,5,6,7\n"),
]

EDGE_CASE_ROWS = {
    "bank_feed": [
        *_make_row_variants(
            bank_row,
            900_000,
            user_id=[None, nan, inf, 1.5, -3.0, -0.0, 1e15, 2.0**63, -(2.0**63), 1e300],
            txn_date=_BANK_DATES,
            description=_RAW_TEXTS,
            amount=[None, nan, 0.0, -0.0, -10.0, inf, -inf],
            txn_type=[None, " CREDIT.", "refund", "Income"],
            category=[None, " ", "Not A Label", "FOOD  &  DRINK"],
            account_name=[None, " ", "--", "Unknown"],
        ),
        bank_row(901_000, "The Gym", None),
        bank_row(-5, user_id=None, account_name=None, category="Travel"),
    ],
    "finance_feed": _make_row_variants(
        finance_row,
        900_000,
        txn_date=[
            None,
            "2021-3-4",
            "2021-02-29",
            "2021-03-04 10:00",
            "2021-03-04T",
            "0000-01-01",
            "1500-02-03",
        ],
        description=[None, "!!!", "The Gym"],
        amount=[nan, 0.0, -10.0],
        txn_type=["debit", "gift"],
        category=["Rent", ""],
    ),
    "merchant_rules": [
        (-1, "corner shop annex", "Travel", 99),
        (500, "orner sh", "Other", 1),
        (501, "😀", "Other", 5),
    ],
    "ledger": _make_edge_case_transactions(900_000, "Travel", "Rare", "Rare"),
    "train_set": _make_edge_case_transactions(910_000, "Travel", "Rare", "Rare"),
    "test_set": _make_edge_case_transactions(920_000, "Never Trained"),
    "feature_rows": [
        (900_000, 1, []),
        (900_001, 1, []),
        (900_002, 1, [(7, 1.0), (3, 0.5), (7, -0.25)]),
        (
            900_003,
            1,
            [
                (3, 0.5),
                None,
                (None, 2.0),
                (4, None),
                (5, nan),
                (6, inf),
                (7, 0.75),
                (8, 0.0),
            ],
        ),
        (900_004, 2, [(9, 1.0), (9, -1.0)]),
        (900_005, 2, [(-4, 1.0), (2_000_000_000, 2.0)]),
        *((900_010 + code, code % 12, [(2016, 30.0 + code)]) for code in range(24)),
    ],
    "model_runs": [
        (9_001, "svm", True, None, None, None, None, None),
        (9_002, "one variant", False, None, None, "{}", 1.0, 0.5),
        (9_003, "svm", False, 1, 1, "{}", 1.0, 0.5),
        (9_004, "svm", False, 2, 1, "{}", 1.0, 0.5),
    ],
    "prediction_log": [
        (1, 9_001, BANK, None, "Travel"),
        (1, 9_002, BANK, "Travel", "accuracy"),
        (1, 9_002, BANK, "Travel", "accuracy"),
        (1, 9_002, FINANCE, "Travel", "Travel"),
        (1, 9_003, BANK, "Travel", "Travel"),
        (1, 9_004, BANK, "Other", "Other"),
        (1, 9_999, BANK, "unlisted", "travel"),
    ],
    "feed_files": [
        (file_id, source, "odd.csv", text)
        for file_id, (source, text) in enumerate(_UPLOADS, 900)
    ],
}
