"""Replace personal data (PII) with deterministic, format-preserving pseudonyms.

A candidate is replaced only if it passes validation: check digits for cards and IBANs, ranges for
IP addresses, and the calendar for dates. Its pseudonym passes the same validation. There is no
mapping table, so no shuffle is needed, and anyone with the key can reverse the pseudonymization.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from minutebook.llm.feistel import Permuter

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    name[:end]: number for number, name in enumerate(_MONTHS, 1) for end in (None, 3)
}
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_FIRST_DAY = date(1900, 1, 1)
_DAYS = (date(2100, 1, 1) - _FIRST_DAY).days
_ALPHANUMERIC = (digits, ascii_lowercase, ascii_uppercase)

_MONTH = rf"(?:{'|'.join(_MONTHS)}|(?:{'|'.join(name[:3] for name in _MONTHS)})\.?)"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
# Access key prefixes used by well-known services.
_KEY_PREFIX = r"A[KS]IA(?=[A-Z0-9]{16}\b)|gh[pousr]_|sk_live_|xox[abp]-"
_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?[ \t]{0,4}[=:][ \t]{0,4}["']?"""
)
# Regex for each PII type. If several match at one position, the first valid match is used.
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": rf"(?:{_ASSIGNMENT}(?![A-Za-z]+\b)|\b(?:{_KEY_PREFIX}))[A-Za-z0-9_+/-]{{8,}}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
    "card": r"\b(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|[2-6][0-9]{3}(?:[0-9]{9,15}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
    "ssn": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "phone": r"(?<!\w)(?:(?:\+1[ .-]?)?"
    r"(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}"
    r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9])\b",
    "ip": r"\b(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b(?!\.[0-9])",
    "ipv6": r"\b(?i:(?:[23][0-9a-f]|f[cde])[0-9a-f]{2}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})\b",
    "date": r"\b(?:[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
    rf"|(?:{_MONTH} {_DAY},?|{_DAY} {_MONTH}) [0-9]{{4}})(?![0-9])",
}
_PII_REGEXES = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
_ANY_PII_REGEX = re.compile(
    "|".join(f"(?:{pattern})" for pattern in _PATTERNS.values())
)
# Every candidate contains one of these and none spans lines, so most lines can be skipped.
_PREFILTER_REGEX = re.compile("[0-9@=:_-]|A[KS]IA")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(documents: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add their positions in the new text as ``spans``.

    A span has a ``kind``, a zero-based ``start`` in code points and a ``length``. ``reverse``
    applies the inverse permutations. A null or empty text is unchanged and has no spans. Each input
    row yields one output row, including duplicates. Other columns pass through, but an existing
    ``spans`` column is overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    permuter = Permuter(key, backwards=reverse)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(
            texts, _PREFILTER_REGEX.pattern
        ).to_pylist()
        results = (
            pseudonymize_text(t.as_py(), permuter) if m else ("", [])
            for t, m in zip(texts, candidate_mask)
        )
        return pa.array(
            [(text if spans else None, spans) for text, spans in results], _RESULT_TYPE
        )

    nested_df = documents.select(
        struct("*").alias("row"), pseudonymize_batch("text").alias("changed")
    )
    row = (
        col("row")
        .withField("text", coalesce("changed.text", "row.text"))
        .withField("spans", col("changed.spans"))
    )
    return nested_df.select(row.alias("row")).select("row.*")


def pseudonymize_text(
    text: str, permuter: Permuter
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the spans of its pseudonyms."""
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for kind, match, pseudonym in _find_pii(text, permuter):
        output_pos += match.start() - input_pos
        segments += [text[input_pos : match.start()], pseudonym]
        spans.append((kind, output_pos, len(pseudonym)))
        input_pos = match.end()
        output_pos = output_pos + len(pseudonym)
    return "".join(segments) + text[input_pos:], spans


def _find_pii(text: str, permuter: Permuter) -> Iterator[tuple[str, re.Match, str]]:
    line_end = 0
    while prefilter_match := _PREFILTER_REGEX.search(text, line_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        while candidate := _ANY_PII_REGEX.search(text, pos, line_end):
            pos = candidate.start() + 1
            for kind, pattern in _PII_REGEXES.items():
                match = pattern.match(text, candidate.start(), line_end)
                if match and (pseudonym := _PSEUDONYMIZERS[kind](match[0], permuter)):
                    yield kind, match, pseudonym
                    pos = match.end()
                    break


def _pseudonymize_email(value: str, permuter: Permuter) -> str:
    """Permute the local part and domain together, preserving the top-level domain and case."""
    name, dot, tld = value.rpartition(".")
    lowercased = name.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    permuted = permuter.characters("email", lowercased, digits, ascii_lowercase)
    return _match_case(name, permuted) + dot + tld


def _pseudonymize_secret(value: str, permuter: Permuter) -> str:
    """Permute the secret in blocks to avoid quadratic-time arithmetic on one huge integer."""
    prefix = re.match(f"{_ASSIGNMENT}|{_KEY_PREFIX}", value)[0]
    # a-f is a separate alphabet so that lowercase hexadecimal values remain hexadecimal.
    alphabets = (digits, ascii_lowercase[:6], ascii_lowercase[6:], ascii_uppercase)
    blocks = (
        value[start : start + 128] for start in range(len(prefix), len(value), 128)
    )
    return prefix + "".join(
        permuter.characters("secret", block, *alphabets) for block in blocks
    )


def _pseudonymize_iban(value: str, permuter: Permuter) -> str | None:
    def compute_check_digits(account: str) -> str:
        numeric = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(numeric + '00') % 97:02}"

    if value[2:4] != compute_check_digits(value[4:]):
        return None
    account = permuter.characters("iban", value[4:], *_ALPHANUMERIC)
    return value[:2] + compute_check_digits(account) + account


def _pseudonymize_card(value: str, permuter: Permuter) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the Luhn digit."""

    def compute_check_digit(payload: str) -> str:
        numbers = [int(char) for char in reversed(payload) if char in digits]
        return str(
            -(sum(sum(divmod(2 * n, 10)) for n in numbers[::2]) + sum(numbers[1::2]))
            % 10
        )

    if value[-1] != compute_check_digit(value[:-1]):
        return None
    payload = value[0] + permuter.characters("card", value[1:-1], digits)
    return payload + compute_check_digit(payload)


def _pseudonymize_ssn(value: str, permuter: Permuter) -> str | None:
    parts = [int(part) for part in value.split("-")]
    valid_ranges = (
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10000),
    )
    if any(part not in allowed for part, allowed in zip(parts, valid_ranges)):
        return None
    return "{:03}-{:02}-{:04}".format(*permuter.choices("ssn", parts, valid_ranges))


def _pseudonymize_phone(value: str, permuter: Permuter) -> str:
    """Permute the digits after the country prefix, so results match with and without ``+1``."""
    country_prefix = re.match(r"(?:\+(?:[17]|[0-9]\D*[0-9]))?", value)[0]
    return country_prefix + permuter.characters(
        "phone", value[len(country_prefix) :], digits
    )


def _pseudonymize_ipv4(value: str, permuter: Permuter) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    ranges = [
        (range(10), range(10, 100), range(100, 256))[len(str(n)) - 1] for n in octets
    ]
    if max(octets) > 255:
        return None
    permuted = permuter.choices("ip", octets, ranges)
    return ".".join(f"{octet:0{len(part)}}" for octet, part in zip(permuted, parts))


def _pseudonymize_ipv6(value: str, permuter: Permuter) -> str | None:
    """Permute all but the first group and leading zeros, so abbreviated forms map consistently."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    chars, alphabets = list(value.lower()), {}
    for group in re.compile("[1-9a-f][0-9a-f]*").finditer(value.lower(), 4):
        for pos in range(*group.span()):
            allowed_digits = digits[1:] if pos == group.start() else digits
            alphabets[pos] = (
                allowed_digits if chars[pos] in digits else ascii_lowercase[:6]
            )
    permuted = permuter.choices(
        "ipv6", [chars[pos] for pos in alphabets], [*alphabets.values()]
    )
    for pos, char in zip(alphabets, permuted):
        chars[pos] = char
    return _match_case(value, chars)


def _match_case(original: str, chars: Iterable[str]) -> str:
    pairs = zip(original, chars)
    return "".join(new.upper() if old in ascii_uppercase else new for old, new in pairs)


def _pseudonymize_date(value: str, permuter: Permuter) -> str | None:
    """Map a date from 1900 to 2099 to another date, consistently across date formats.

    Dates with slashes or hyphens are parsed month-first where possible. To preserve field order and
    digit counts, the permuted day and month stay on the same side of 10 and 13 as the originals.
    "May" is treated as a full month name, so an abbreviated month that maps to May is restored as
    a full name when reversed.
    """
    parts = re.split(r"(\W+)", value)
    numbers = [
        _MONTH_NUMBERS.get(part) or int(part.rstrip(ascii_lowercase))
        for part in parts[::2]
    ]
    month_first = (
        parts[0] in _MONTH_NUMBERS or parts[1] in ("/", "-") and numbers[0] <= 12
    )
    order = "mdy" if month_first else "ymd" if numbers[0] > 31 else "dmy"
    try:
        parsed_date = date(*(numbers[order.index(field)] for field in "ymd"))
    except ValueError:
        return None
    if not 0 <= (parsed_date - _FIRST_DAY).days < _DAYS:
        return None

    def get_format_key(days: int) -> tuple[bool, bool, bool]:
        candidate = _FIRST_DAY + timedelta(days)
        return candidate.month < 10, candidate.day < 10, candidate.day < 13

    days = (parsed_date - _FIRST_DAY).days
    permuted_days = permuter.number(
        "date", days, _DAYS, lambda n: get_format_key(n) == get_format_key(days)
    )
    permuted_date = _FIRST_DAY + timedelta(permuted_days)
    fields = {"y": permuted_date.year, "m": permuted_date.month, "d": permuted_date.day}
    parts[::2] = [
        _format_date_part(part, fields[field]) for part, field in zip(parts[::2], order)
    ]
    return "".join(parts)


def _format_date_part(part: str, number: int) -> str:
    """Format ``number`` like ``part``: a full or short month name, ordinal or padded number."""
    if part in _MONTH_NUMBERS:
        return _MONTHS[number - 1] if part in _MONTHS else _MONTHS[number - 1][:3]
    suffix = "" if part.isdigit() else _ORDINAL_SUFFIXES.get(number, "th")
    return f"{number}{suffix}".zfill(len(part))


_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "secret": _pseudonymize_secret,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "phone": _pseudonymize_phone,
    "ip": _pseudonymize_ipv4,
    "ipv6": _pseudonymize_ipv6,
    "date": _pseudonymize_date,
}
