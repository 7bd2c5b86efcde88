"""Generate candidate PII spans and extract their format and context features.

The rules match only unambiguous PII. The candidate generators favour recall and emit every plausible interpretation, so
their spans overlap and most are false positives for a classifier to filter. All patterns run in linear time on any text.
"""

import ipaddress
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")
CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

# Keywords that typically precede each PII type, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("contact", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "login"),
    "card": ("amex", "card", "credit", "debit", "mastercard", "visa"),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("security", "social", "ssn", "taxpayer"),
    "iban": ("account", "bank", "iban", "transfer"),
}
NON_PII_KEYWORDS = (
    "build",
    "date",
    "invoice",
    "isbn",
    "order",
    "page",
    "price",
    "serial",
    "total",
    "tracking",
    "version",
)
_SEPARATOR_CHARS = " -.(:@["
FEATURES = (
    *(f"is_{kind}" for kind in PII_TYPES),
    *(
        "length",
        "n_digits",
        "n_letters",
        "n_groups",
        "first_group",
        "last_group",
        "shortest_group",
        "longest_group",
    ),
    *(f"n_of_{ord(char):x}" for char in _SEPARATOR_CHARS),
    *(
        "first_digit",
        "has_plus",
        "is_valid",
        "glued_before",
        "glued_after",
        "digits_before",
        "digits_after",
    ),
    *("own_cue", "other_cue"),
)

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL_AT_WORD_START = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile("[0-9]+")
_DIGIT_RUN = re.compile(r"[+(]?[0-9]++(?:\)?[ ./-]?\(?[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOOSE_EMAIL = re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+")
_AT_SIGNS = ("@", "[at]", "(at)", " at ")
_LONG_IP = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}")
_COMMON_DOMAIN = re.compile(r"\W(?:com|org|net|edu|gov|info|[a-z]{2})$")
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT_COUNTS_BY_TYPE = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS_BY_TYPE.values()))
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    weighted = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)
    return (sum(weighted.encode()) - ord("0") * len(digits)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_valid(kind: str, value: str) -> bool:
    """Check whether a value passes the validation for its PII type."""
    match kind:
        case "email":
            return bool(_COMMON_DOMAIN.search(value))
        case "ip":
            try:
                return not ipaddress.ip_address(value).is_loopback
            except ValueError:
                return False
        case "card":
            return passes_luhn(_extract_digits(value))
        case "ssn":
            return bool(_SSN.fullmatch(value))
        case "iban":
            return iban_remainder(value) == 1
    return value.count("(") == value.count(")")


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the same matches as `_EMAIL.finditer`, in linear time.

    A match can only start mid-word directly after the previous match, so all other mid-word positions are skipped.
    """
    match = _EMAIL_AT_WORD_START.search(text)
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_WORD_START.search(
            text, match.end()
        )


def find_rule_matches(text: str) -> Iterator[Candidate]:
    """Yield unambiguous PII spans: each rule's leftmost non-overlapping matches that pass its validation."""
    if "@" in text:
        yield from (Candidate(*match.span(), "email") for match in _find_emails(text))
    if not _DIGITS.search(text):
        return
    for match in _IP.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield Candidate(*match.span(), "ip")
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Candidate(*match.span(), "card")
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Candidate(*match.span(), "phone")


def _find_digit_spans(text: str) -> Iterator[Candidate]:
    """Yield each span of one or more adjacent digit groups, once for every PII type that allows its digit count.

    A span in the middle of a table of numbers is bounded on both sides by separators that also occur inside it. Only a
    checksum can distinguish it from its neighbours, so it is emitted only as a card number that passes the Luhn check.
    """
    for run in _DIGIT_RUN.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *run.span()))
        separators = [
            None,
            *(text[left.end() : right.start(1)] for left, right in pairwise(groups)),
            None,
        ]
        for start_index, first in enumerate(groups):
            digits, inner_separators = "", set()
            for end_index, last in enumerate(
                groups[start_index : start_index + _MAX_DIGITS], start=start_index + 1
            ):
                digits += last[1]
                if len(digits) > _MAX_DIGITS:
                    break
                is_delimited = (
                    separators[start_index] not in inner_separators
                    or separators[end_index] not in inner_separators
                )
                for kind, allowed_counts in _DIGIT_COUNTS_BY_TYPE.items():
                    if len(digits) in allowed_counts and (
                        is_delimited or kind == "card" and passes_luhn(digits)
                    ):
                        yield Candidate(first.start(), last.end(), kind)
                inner_separators.add(separators[end_index])


def generate_candidates(text: str) -> Iterator[Candidate]:
    """Yield the spans that may be PII."""
    if any(at_sign in text for at_sign in _AT_SIGNS):
        yield from (
            Candidate(*match.span(), "email") for match in _LOOSE_EMAIL.finditer(text)
        )
    if ":" in text:
        yield from (Candidate(*match.span(), "ip") for match in _LONG_IP.finditer(text))
    if _DIGITS.search(text):
        yield from (Candidate(*match.span(), "iban") for match in _IBAN.finditer(text))
        yield from _find_digit_spans(text)


def features(text: str, candidate: Candidate) -> list[float]:
    """Return the feature vector for a candidate span, in `FEATURES` order."""
    start, end, kind = candidate
    value = text[start:end]
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + 3]
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    context_words = set(_LETTERS.findall(before.lower())[-CONTEXT_WORDS:])
    feature_values = [
        *(kind == pii_type for pii_type in PII_TYPES),
        *(
            len(value),
            sum(group_lengths),
            sum(map(str.isalpha, value)),
            len(group_lengths),
        ),
        *(group_lengths[0], group_lengths[-1], min(group_lengths), max(group_lengths)),
        *map(value.count, _SEPARATOR_CHARS),
        *(
            int(_extract_digits(value)[:1] or -1),
            value.startswith("+"),
            _is_valid(kind, value),
        ),
        *(
            bool(before[-1:].strip(" \t\n\"'")),
            bool(after.lstrip(".,;!?\"'")[:1].strip()),
        ),
        *(bool(_DIGITS.search(before[-3:])), bool(_DIGITS.search(after))),
        *(
            not context_words.isdisjoint(CONTEXT_KEYWORDS[kind]),
            not context_words.isdisjoint(NON_PII_KEYWORDS),
        ),
    ]
    return [float(x) for x in feature_values]
