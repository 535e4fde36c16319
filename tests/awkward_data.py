"""A small synthetic dataset covering the data quality issues that exports may contain.

One buyer accounts for a third of the payments, many with the same timestamp and amount. Some ids differ only in
case, whitespace or Unicode normalization. Timestamps fall on hour boundaries and in a daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

from tests.helpers import company, payment

EDGE_CASE_IDS = [
    "",
    " ",
    "hub ",
    "HUB",
    "é",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    'a,"b"',
    "null",
]
PROVIDERS = [
    "bank",
    None,
    "",
    " padded ",
    'Comma, "quoted"',
    "line\nbreak",
    "back\\slash\\",
    "青岚",
    "x" * 5000,
]
PROMOTIONS = [
    None,
    None,
    None,
    "no promotion",
    "No Promotion",
    "",
    "P1",
    "P1",
    "P2",
    "unlisted",
]
AMOUNTS = [
    None,
    0,
    -0.5,
    -1,
    -250,
    100.5,
    101.5,
    1000,
    1000.25,
    5e4,
    5e4,
    5e4,
    3e10,
    4e10,
]
STATUSES = [
    "BELUM_VALIDASI",
    "BELUM_VALIDASI",
    "AKUN_DIBEKUKAN",
    "akun_dibekukan",
    None,
]
TIMESTAMPS = [
    "2023-03-12 02:30:00",
    "2023-03-12 03:30:00",
    "2023-03-31 23:59:59.999999",
    "2023-04-01 00:00:00",
    "2023-04-14 08:59:59.999999",
    "2023-04-14 09:00:00",
    "2023-06-18 17:00:00",
    "2023-09-30 23:59:59.5",
    "2023-10-01 00:00:00",
    "2023-11-05 01:30:00",
]

# A mix of valid and deliberately malformed CSV records.
PAYMENT_RECORDS = [
    "p1,A,B,10.5,card,Bank,2023-01-01 10:00:00,2023-01-01 10:00:00.123456,P1",
    '"p2","","B","1e3"," card ","Comma, ""quoted""\nbank","2023-03-12 02:30:00.5","",',
    ",,,,,,,,",
    "p3,A,B, 10,card,Bank,2023-01-01 10:00:00,,",
    "p4,A,B,NaN,card,Bank,2023-01-01 10:00:00,,",
    "p5,A,B,1e999,card,Bank,2023-01-01 10:00:00,,",
    "p6,A,B,1,card,Bank,2023-02-30 10:00:00,,",
    "p7,A,B,1,card,Bank,2023-01-01 10:00:00,,,",
    '"p8,A',
    "",
    None,
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    payment_rows = _generate_payments(rng)
    return {
        "payment_transactions": payment_rows,
        "companies": _generate_companies(rng),
        "payment_requests": [
            (
                rng.choice([None, "lost", row[0]]),
                rng.choice([None, 0.0, 1.5]),
                rng.choice([None, "bill"]),
            )
            for row in rng.choices(payment_rows, k=300)
        ],
        "promotions": [
            ("P1", None, "One", 10.0),
            ("P1", "unknown", "One", 10.0),
            ("P1", "ONE", None, 25.0),
            ("P2", "TWO", "Two,\r\n lines", None),
            ("no promotion", "X", None, 0.0),
            ("", "", "", 1.0),
            (None, "DRAFT", None, 5.0),
            (None, None, None, None),
            (None, None, None, None),
        ],
        "export_lines": _make_export_lines(),
    }


def _make_account_ids() -> list[str]:
    return [f"c{index:02d}" for index in range(30)] + EDGE_CASE_IDS


def _generate_payments(rng: random.Random) -> list[tuple]:
    def generate_timestamp() -> dt.datetime | str:
        if rng.random() < 0.4:
            return rng.choice(TIMESTAMPS)
        return dt.datetime(2023, 1, 1) + dt.timedelta(
            microseconds=rng.randrange(400 * 86_400 * 10**6)
        )

    def generate_payment(buyer, seller, **overrides) -> tuple:
        defaults = {
            "amount": rng.choice(
                [rng.choice(AMOUNTS), round(rng.lognormvariate(10, 2))]
            ),
            "at": generate_timestamp(),
            "promotion": rng.choice(PROMOTIONS),
            "id": f"p{rng.randrange(900):03d}",
            "updated": rng.choice([None, dt.datetime(2023, rng.randint(1, 2), 1)]),
            "provider": rng.choice(PROVIDERS),
        }
        return payment(buyer, seller, **defaults | overrides)

    account_ids = [*_make_account_ids(), "hub", None]
    rows = [
        generate_payment(rng.choice(account_ids), rng.choice(account_ids))
        for _ in range(450)
    ]
    rows += [
        generate_payment(
            "hub", rng.choice(["hub", "hub", "hub", rng.choice(account_ids)])
        )
        for _ in range(250)
    ]
    rows += [
        generate_payment("hub", "hub", at=TIMESTAMPS[0], amount=5e4) for _ in range(50)
    ]
    rows += [generate_payment(None, rng.choice(["hub", None])) for _ in range(60)]
    rows += [
        generate_payment("c01", "c02", amount=None, promotion="P2", at=day * 86_400)
        for day in range(5)
    ]
    rows += [generate_payment("priceless", "c03", amount=None) for _ in range(6)]
    rows += [
        generate_payment(*pair)
        for pair in pairwise(rng.sample([f"chain{n:02d}" for n in range(12)], 12))
    ]
    rows += [generate_payment(f"ring{n}", f"ring{(n + 1) % 4}") for n in range(4)]
    rows += [(*row[:-1], "no promotion") for row in rows[:60] if row[-1] is None]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_companies(rng: random.Random) -> list[tuple]:
    def generate_company(company_id: str) -> tuple:
        fraud, blacklist, testing = rng.choices([0, 0, 0, 0, 0, 1, None], k=3)
        kyc, kyb = rng.choices(STATUSES, k=2)
        verified = rng.choice([0, 0, 1, None])
        kind = rng.choice(["limited", "unknown", "", None])
        return company(
            company_id,
            fraud,
            blacklist,
            kyc,
            kyb,
            verified,
            testing,
            kind,
            rng.randint(2021, 2023),
        )

    company_ids = [*_make_account_ids()[3:-2], "hub", "idle", "chain03", "chain07"]
    rows = [
        generate_company(company_id)
        for company_id in company_ids + rng.choices(company_ids, k=15)
    ]
    rows += [
        company("chain00", fraud=1),
        company("twin", kind=None),
        company("twin", kind="unknown"),
    ]
    rows += [
        company(company_id, kyc="BELUM_VALIDASI", kyb="BELUM_VALIDASI", verified=0)
        for company_id in ("c05", "idle")
    ]
    return rows + rng.choices(rows, k=8)


def _make_export_lines() -> list[tuple]:
    files = {
        "payment_transactions": ["any header", *PAYMENT_RECORDS, PAYMENT_RECORDS[0]],
        "payment_requests": [
            None,
            "p1,.5,bill",
            "dpt_id,total_fee_amount,document_type",
            "p1,5",
        ],
        "companies": [
            "",
            "c1,,,,1,-0,+1,,0,2020-01-01 00:00:00",
            "c2,,,,1.0,,,,,",
            "c3,,,,2147483648,,,,,",
        ],
        "promotions": ["P0,ZERO,A header that looks like data,1"],
        "refunds": ["id", "r1"],
    }
    lines = [
        (name, f"{name}/1.csv", line_number, text)
        for name in files
        for line_number, text in enumerate(files[name], 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
