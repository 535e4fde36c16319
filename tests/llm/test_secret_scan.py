"""All keys, tokens, passwords and card numbers in this module are fake test data."""

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm import secret_scan
from paysift.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents

SCANNER = SecretScanner(RULES)
CARD = "4111111111111111"


def find_secrets_by_pattern(text: str) -> list[tuple[str, int, int]]:
    """Find the three kinds of secret that have no checksum by running regexes over the full text."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def service_token(prefix: str = "ghp_") -> str:
    body = "MadeUpForTheTests".ljust(30, "x")
    return (
        prefix
        + body
        + encode_in_base(
            zlib.crc32(body.encode()),
            string.digits + string.ascii_letters.swapcase(),
            6,
        )
    )


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return encode_in_base(
        int.from_bytes(payload_with_checksum),
        "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz",
        111,
    )


FRAGMENTS = [
    *"secret oken TOKEN passw ord d Api _ key AKIA akia ABCDEFGH 0123456789ab fedcba F z = : ' \" - é 😀 ſ K".split(),
    *(" ", "\n", CARD, "4111 ", service_token(), wallet_key()),
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_prefilter_has_no_false_negatives(text):
    expected = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.is_valid(match)
    ]
    actual = SCANNER.scan(text)
    assert actual == sorted(expected, key=lambda span: span[1])
    assert [
        span for span in actual if span[0] in ("assign", "access", "hex")
    ] == find_secrets_by_pattern(text)


def test_rejected_short_value_still_suppresses_overlapping_match():
    assert SCANNER.scan("secret=token :abcdefg") == []
    assert SCANNER.scan("secret token :abcdefg") == [("assign", 7, 21)]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("service_token", service_token()),
        ("service_token", service_token("npm_")),
        ("wallet_key", wallet_key()),
        ("card", CARD),
        ("card", "4111-1111-1111-1111"),
        ("card", "3782 822463 10005"),
    ],
)
def test_one_wrong_character_fails_checksum(kind, secret):
    assert SCANNER.scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert SCANNER.scan(f"é {secret[:7]}7{secret[8:]}.") == []


def test_finds_secrets_across_chunk_boundaries(monkeypatch):
    text = f"😀 api_key = 'abcdef' AKIA{'Q' * 16} {'ab' * 30} {CARD} " * 5
    expected = SCANNER.scan(text)
    for chunk_size in range(1, 40):
        monkeypatch.setattr(secret_scan, "_STRETCH", chunk_size)
        assert SCANNER.scan(text) == expected
    assert len(expected) == 20


def test_handles_edge_case_duplicate_and_long_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "漢 " * 1_500_000 + "Password: hunter22",
        "a" * 200_000,
        "token=" + "0f" * 12,
    ]
    rows = [*enumerate(texts), *enumerate(texts)]
    docs_df = documents(spark, rows)
    scanned_df = find_secrets(docs_df)
    assert scanned_df.columns == [*docs_df.columns, "secrets"]
    actual = sorted(
        (row.doc_id, [tuple(span) for span in row.secrets])
        for row in scanned_df.drop("text").collect()
    )
    assert actual == sorted(
        (doc_id, find_secrets_by_pattern(text or "")) for doc_id, text in rows
    )
    assert find_secrets(scanned_df).columns == scanned_df.columns
    assert find_secrets(documents(spark, [])).isEmpty()


def test_redacts_overlapping_secrets_once(spark):
    docs_df = documents(
        spark, enumerate([None, "", f"é token={'0f' * 12}, card {CARD}."])
    )
    assert collect_sorted_rows(redact_secrets(docs_df), "doc_id", "text") == [
        (0, None),
        (1, ""),
        (2, "é [SECRET], card [SECRET]."),
    ]


def test_applies_custom_rules_without_shuffle(spark):
    docs_df = spark.range(1).selectExpr("'pin 1234, PIN 12' AS text")
    scanned_df = find_secrets(docs_df, [SecretRule("pin", ["pin"], r"(?i)pin \d{4}")])
    assert [tuple(span) for span in scanned_df.first().secrets] == [("pin", 0, 8)]
    assert "Exchange" not in get_physical_plan(scanned_df)
    with pytest.raises(ValueError):
        find_secrets(docs_df, [SecretRule("pin", [], r"\d")])
