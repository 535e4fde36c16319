"""Detects credentials in text using three stages of increasing cost.

1. A single Aho-Corasick pass finds the keywords of all rules, regardless of the number of rules.
2. Each rule's regular expression runs only at its keyword hits, anchored at the start of the keyword.
3. Embedded checksums are validated, for formats that have one, to filter out false positives.

The keyword pass runs on normalised text: letters are lower-cased and every hexadecimal digit becomes ``#``. This lets
secrets without a fixed prefix use a run of digits as their keyword. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.blocks import with_computed_column

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = re.sub("[0OIl]", "", _BASE62)
_FOLDED = bytes(
    ord("#") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()
_STRETCH = 2**16
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Attributes:
        keywords: ASCII prefixes. Every match must start with one, ignoring case and treating all hex digits as equal.
        pattern: Regular expression whose leftmost non-overlapping matches are the candidates.
        is_valid: Candidate validator. Rejected candidates are dropped and scanning resumes after them.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match[str]], bool] = bool


def has_valid_crc32(token: str) -> bool:
    """Check that the last six characters are the base-62 CRC-32 of the rest of the token."""
    return zlib.crc32(token[:-6].encode()) == _number(token[-6:], _BASE62)


def has_valid_base58_checksum(key: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _number(key, _BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_valid_luhn_checksum(card_number: str) -> bool:
    """Check that the last digit is a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(card_number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Matched by format only: password or key assignments, cloud access key ids, and long hexadecimal strings.
SHAPE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
)

# Validated by checksum: GitHub and npm tokens, wallet extended private keys, and payment card numbers.
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_([0-9A-Za-z]{36})\b",
        lambda match: has_valid_crc32(match[1]),
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}\b",
        lambda match: has_valid_base58_checksum(match[0]),
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000", "0000-0000"),
        r"\b(?:(?:4\d|5[1-5]|2[2-7]|6[05])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -]?)\d{6}\2\d{5})\b",
        lambda match: has_valid_luhn_checksum(match[0]),
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, column: str = "secrets"
) -> DataFrame:
    """Add ``column`` with each secret's ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.

    Matches are sorted by start, then by rule order. Matches of different kinds may overlap. Null or empty text gives
    an empty list. Duplicate rows are preserved, each with its own matches.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text or "") for text in texts.to_pylist()], _SPANS
        )

    return with_computed_column(
        docs, column, "array<struct<kind: string, start: long, end: long>>", scan_batch
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mark``, merging overlapping matches. Nulls are preserved."""
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and scanner.redact(text, mark) for text in texts.to_pylist()],
            pa.string(),
        )

    return with_computed_column(docs, "text", "string", redact_batch)


class SecretScanner:
    """Scans text for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        if not rules or not all(rule.keywords and all(rule.keywords) for rule in rules):
            raise ValueError(
                "Give at least one rule, and for each rule keywords that are not empty."
            )
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_fold_to_ascii, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    {*self._keywords.get(keyword, ()), (len(keyword), rule_idx)},
                )
        self._keywords.make_automaton()
        self._longest = max(map(len, self._keywords))

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for every secret in the text."""
        findings, resume_at = [], [0] * len(self._rules)
        for start, rule_idx in self._hits(text):
            if start >= resume_at[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                resume_at[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    findings.append((self._rules[rule_idx].kind, *match.span()))
        return findings

    def redact(self, text: str, mark: str) -> str:
        """Return the text with its secrets replaced by ``mark``."""
        parts, cursor = [], 0
        for _, start, end in self.scan(text):
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mark.join([*parts, text[cursor:]])

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(start, rule index)`` for each keyword hit in order, scanning in chunks to bound memory use."""
        for offset in range(0, len(text), _STRETCH):
            matches = self._keywords.iter(
                _fold_to_ascii(text[offset : offset + _STRETCH + self._longest])
            )
            starts = (
                (last + 1 - length, rule_idx)
                for last, entries in matches
                for length, rule_idx in entries
            )
            yield from sorted(
                (offset + start, rule_idx)
                for start, rule_idx in starts
                if start < _STRETCH
            )


def _fold_to_ascii(text: str) -> str:
    """Normalise text to one ASCII character per code point, preserving offsets."""
    return text.encode("ascii", "replace").translate(_FOLDED).decode()


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda value, digit: value * len(alphabet) + alphabet.index(digit), digits, 0
    )
