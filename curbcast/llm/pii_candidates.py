"""PII span detection with strict and loose patterns, and feature extraction for candidate spans."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "ssn",
    "iban",
    "secret",
    "name",
    "address",
    "birthdate",
)


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


# Strict patterns, redacted regardless of context. The lookbehind does not affect the matches; it
# only avoids retrying the pattern at every position in a long run of digits.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_STRICT_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns. Each is tried at the start of every word, so matches may overlap.
_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_PROPER_NOUN_PATTERN = r"(?-i:[A-ZÀ-ÞĀ-ž][a-zß-ž]{1,24}+(?:-[A-ZÀ-Þ][a-zß-ž]{1,24}+)?+)"
_STREET_SUFFIX_PATTERN = (
    r"(?:street|st|avenue|ave|road|rd|lane|drive|boulevard|blvd|court|square)"
)
_LOOSE_PATTERNS = (
    (
        "email",
        rf"[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[a-z][\w-]{{1,62}}){{1,5}}",
    ),
    ("ip", r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"),
    ("ip", r"[0-9a-f]{1,4}+(?::[0-9a-f]{0,4}){2,7}"),
    ("card", r"\d{12,19}"),
    ("card", r"\d{4}[ .-]\d{4}[ .-]\d{4}[ .-]\d{4}|\d{4}[ .-]\d{6}[ .-]\d{5}"),
    ("phone", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-])\d{3,4}[ .-]?\d{4}"),
    ("phone", r"0\d(?:[ .]\d\d){4}|\d{9,11}"),
    ("ssn", r"\d{3}[ -]\d{2}[ -]\d{4}"),
    ("iban", r"(?-i:[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)"),
    ("secret", r"(?<![+/-])[\w+/-]{16,}+={0,2}"),
    ("secret", r"""(?:(?<=[=:"'])|(?<=[=:] ))[^\s"'=:]{6,}+"""),
    (
        "name",
        rf"{_PROPER_NOUN_PATTERN}(?: (?-i:[A-Z])\.)?(?: {_PROPER_NOUN_PATTERN}){{1,2}}",
    ),
    (
        "address",
        rf"\d{{1,5}}[a-z]?(?: {_PROPER_NOUN_PATTERN}){{1,3}} {_STREET_SUFFIX_PATTERN}",
    ),
    (
        "address",
        rf"\d{{1,4}},? (?:rue|avenue|boulevard)(?: de la| des?| du)?(?: {_PROPER_NOUN_PATTERN}){{1,3}}",
    ),
    (
        "address",
        rf"(?:calle|avenida|plaza)(?: {_PROPER_NOUN_PATTERN}){{1,3}},? \d{{1,4}}",
    ),
    (
        "address",
        r"(?-i:[A-ZÄÖÜ][a-zß-ü]{1,24}(?:straße|strasse|weg|allee|gasse)) \d{1,4}[a-z]?",
    ),
    ("birthdate", r"(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d"),
)
_CANDIDATE_REGEXES = [
    (kind, re.compile(rf"(?<!\w)(?=({pattern})(?!\w))", re.ASCII | re.IGNORECASE))
    for kind, pattern in _LOOSE_PATTERNS
]

# Context words that indicate each kind of PII, and those that indicate a non-PII look-alike.
PII_CONTEXT_WORDS = {
    "email": ("email", "mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer"),
    "secret": ("password", "passwd", "pwd", "token", "secret", "key", "bearer"),
    "name": (
        "name",
        "mr",
        "mrs",
        "ms",
        "dr",
        "dear",
        "patient",
        "signed",
        "herr",
        "madame",
    ),
    "address": ("address", "lives", "ship", "deliver", "adresse"),
    "birthdate": ("born", "birth", "birthday", "dob", "geboren"),
}
NON_PII_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "isbn",
    "serial",
    "commit",
    "checksum",
    "total",
    "time",
)
# Publicly known API key prefixes of widely used services.
API_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

# No pattern spans lines, and none can match a line that fails this prefilter. Only emails, secrets
# and names can match without a digit or a colon.
PREFILTER_PATTERN = (
    r"[0-9@=:]|\.[A-Za-z]|[ \[(](?i:dot)[ \])]"
    r"""|[\w+/-]{16}|["'][^\s"'=:]{6}"""
    r"|[A-ZÀ-ÞĀ-ž][a-zß-ž]+(?: [A-Z]\.)? [A-ZÀ-ÞĀ-ž][a-zß-ž]"
)

_CONTEXT_CHARS = 28
_LABEL_RE = re.compile(r"""(\w+)(?: is| on| by)?[ .:="']*$""")
_LETTERS_RE = re.compile("[a-z]+")
_DIGITS_RE = re.compile("[0-9]+")


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a value passes the range, length, prefix or checksum check for its kind."""
    digit_groups = _DIGITS_RE.findall(value)
    digits = "".join(digit_groups)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in digit_groups
            )
        case "card":
            return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return (
                0 < int(digit_groups[0]) < 900
                and int(digit_groups[1]) > 0
                and int(digit_groups[2]) > 0
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(API_KEY_PREFIXES)
    return " at " not in value or " dot " in value


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping strict matches of each kind, skipping malformed values."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()
    for kind, pattern in _STRICT_PATTERNS.items():
        for match in pattern.finditer(text):
            if is_well_formed(kind, match[0]):
                yield Span(kind, *match.span())


def find_candidate_spans(line: str) -> list[Span]:
    """Return the sorted, distinct spans in a line that match any loose PII pattern."""
    matches = (
        (kind, match)
        for kind, regex in _CANDIDATE_REGEXES
        for match in regex.finditer(line)
    )
    return sorted({Span(kind, *match.span(1)) for kind, match in matches})


def extract_span_features(line: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and surrounding context."""
    kind, start, end = span
    value, length = line[start:end], end - start
    left_context = line[max(start - _CONTEXT_CHARS, 0) : start].lower()
    right_context = line[end : end + 2]
    digit_groups = _DIGITS_RE.findall(value)
    preceding_words = _LETTERS_RE.findall(left_context)[-3:]
    n_digits = sum(map(len, digit_groups))
    label_match = _LABEL_RE.search(left_context)
    char_classes = [
        char.isdigit() + 2 * char.isupper() + 3 * char.islower() for char in value
    ]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        is_well_formed(kind, value),
        length,
        n_digits,
        n_digits / length,
        char_classes.count(2) / length,
        char_classes.count(0) / length,
        sum(map(int.__ne__, char_classes, char_classes[1:])) / length,
        len(digit_groups),
        max(map(len, digit_groups), default=0),
        int(digit_groups[0][0]) if digit_groups else -1,
        value[0] in "+(",
        value.count("-"),
        value.count(" "),
        # Capitalised words are so common that a context word only counts directly before a name.
        kind != "name"
        and any(word in PII_CONTEXT_WORDS[kind] for word in preceding_words),
        kind == "name"
        and label_match is not None
        and label_match[1] in PII_CONTEXT_WORDS[kind],
        any(word in NON_PII_CONTEXT_WORDS for word in preceding_words),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        left_context.rstrip(" ).-")[-1:].isdigit(),
        left_context.endswith((".", "-", "/", "#")),
        right_context[:1] in ".-" and right_context[1:].isdigit(),
    ]
