"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords that can start a secret. Each rule's regular expression is then
evaluated only at its keyword hits, anchored at the keyword. Formats that embed a checksum are reported only if
the checksum is valid, which distinguishes real tokens from placeholders. No shuffle is required.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError, require_columns
from termtrail.llm.batches import apply_arrow_udf
from termtrail.llm.columns import text_or_empty

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# Encoding alphabets and the Bech32 checksum generator coefficients.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword matching is case-insensitive and maps every hex digit to "0", so a run of hex digits can be a keyword too.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()


class SecretRule(NamedTuple):
    """A detection rule. Every match of ``pattern`` that passes ``is_valid`` must start with one of ``keywords``."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def has_crc32(match: re.Match) -> bool:
    """Check that the second capture group is the Base62-encoded CRC-32 of the first."""
    return zlib.crc32(match[1].encode()) == _decode_base_n(match[2], _BASE62)


def has_bech32_checksum(match: re.Match) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, digits),
    ]
    remainder = 1
    for value in values:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_base58_checksum(match: re.Match) -> bool:
    """Validate Base58Check: the last four bytes must equal the first four of the payload's double SHA-256."""
    number = _decode_base_n(match[0], _BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_luhn_digit(match: re.Match) -> bool:
    """Check that the matched digits pass the Luhn (mod 10) checksum."""
    digits = [int(character) for character in reversed(match[0]) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Secrets detected by pattern alone: credential assignments, access key ids and long hexadecimal strings.
PATTERN_ONLY_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", lambda match: len(match[0]) >= 24),
)
# Published token formats with an embedded checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([^\W_]{30})([^\W_]{6})\b",
        has_crc32,
    ),
    SecretRule("npm", ("npm_",), r"\bnpm_([^\W_]{30})([^\W_]{6})\b", has_crc32),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        has_bech32_checksum,
    ),
    SecretRule(
        "nostr", ("nsec1",), rf"\bnsec1[{_BECH32}]{{58}}\b", has_bech32_checksum
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        has_base58_checksum,
    ),
    SecretRule(
        "card",
        (
            "0000000000000",
            "0000 0000 0000",
            "0000-0000-0000",
            "0000 000000 0000",
            "0000-000000-0000",
        ),
        r"\b(?<!\d\.)(?=[2-6])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))\b",
        has_luhn_digit,
    ),
)
# Published formats with distinctive delimiters but no checksum: PEM private keys and signed JWTs.
DELIMITED_RULES = (
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[\w\s+/=:,.\\]|-(?!----)){40,}+(?:-----END \1-----)?",
    ),
    SecretRule("jwt", ("eyJ",), r"(?<![\w-])eyJ[\w-]{10,}+\.eyJ[\w-]{4,}+\.[\w-]{20,}"),
)
SECRET_RULES = PATTERN_ONLY_RULES + CHECKSUM_RULES + DELIMITED_RULES


def find_secrets(
    docs: DataFrame, kinds: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match in the full ``text``.

    Offsets are zero-based code point indices, with an exclusive end. Findings are sorted by start, then by rule order
    in ``kinds``. Each rule takes its leftmost non-overlapping matches and drops those that fail validation; matches of
    different rules may overlap. A null or empty text has no findings. All rows are returned, including duplicates.
    """
    require_columns(docs, ["text"], "scanning for secrets")
    if not kinds or not all(rule.keywords and all(rule.keywords) for rule in kinds):
        raise InvalidInputError(
            "A scan needs at least one kind of secret, and each kind a keyword"
        )
    return docs.withColumn(
        "secrets",
        apply_arrow_udf(
            text_or_empty(), FINDINGS_SCHEMA, partial(_scan_batch, kinds=tuple(kinds))
        ),
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous span of ``text`` covered by ``secrets`` with ``mask``. A null text stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [
                _mask_spans(text, spans, mask) if spans else text
                for text, spans in pairs
            ],
            pa.string(),
        )

    return redact(text, secrets)


def _scan_batch(texts: pa.Array, kinds: Sequence[SecretRule]) -> pa.Array:
    automaton = _build_keyword_automaton(kinds)
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in kinds]

    def scan_text(text: str) -> list[tuple[str, int, int]]:
        findings, resume_offsets = [], [0] * len(kinds)
        for last_idx, (length, rule_indices) in automaton.iter(_normalise_text(text)):
            start = last_idx + 1 - length
            for rule_idx in rule_indices:
                if start >= resume_offsets[rule_idx] and (
                    match := patterns[rule_idx].match(text, start)
                ):
                    resume_offsets[rule_idx] = match.end()
                    if kinds[rule_idx].is_valid(match):
                        findings.append((start, rule_idx, match.end()))
        return [
            (kinds[rule_idx].name, start, end)
            for start, rule_idx, end in sorted(findings)
        ]

    return pa.array(
        [scan_text(text) for text in texts.to_pylist()], _FINDINGS_ARROW_TYPE
    )


def _build_keyword_automaton(kinds: Sequence[SecretRule]) -> ahocorasick.Automaton:
    """Build an automaton that maps each normalised keyword to its length and rule indices.

    A rule's keywords are truncated to the same length, so its hits are emitted in order of start offset.
    """
    rules_by_keyword = defaultdict(set)
    for rule_idx, rule in enumerate(kinds):
        min_length = min(map(len, rule.keywords))
        for keyword in rule.keywords:
            rules_by_keyword[_normalise_text(keyword[:min_length])].add(rule_idx)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), sorted(rule_indices)))
    automaton.make_automaton()
    return automaton


def _normalise_text(text: str) -> str:
    """Normalise text for keyword matching, emitting one ASCII character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    unmasked_parts, masked_end = [], 0
    for span in spans:
        if span["start"] > masked_end or not unmasked_parts:
            unmasked_parts.append(text[masked_end : span["start"]])
        masked_end = max(masked_end, span["end"])
    return mask.join([*unmasked_parts, text[masked_end:]])


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
