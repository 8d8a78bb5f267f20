"""PII matching in a single text: strict-format base spans, candidate spans and their features."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from stampbook.llm.boosting import FEATURE_LEVELS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban")


class Span(NamedTuple):
    """A text span with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    normalized = re.sub("[^0-9A-Z]", "", value)
    remainder = 0
    for character in normalized[4:] + normalized[:4]:
        remainder = int(f"{remainder}{int(character, 36)}") % 97
    return remainder


def _has_valid_octets(value: str) -> bool:
    return all(
        re.fullmatch("0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", octet)
        for octet in value.split(".")
    )


# Strict formats, each with a validator that a match must pass. The lookbehinds and possessive
# quantifiers do not change what matches; they keep the search linear on long character runs.
_BASE_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# Permissive patterns that favour recall. Matches can overlap; the classifier decides between them.
_AT_PATTERN = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_DOMAIN_LABEL_PATTERN = r"[\w-]{1,63}"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,8}}",
        ),
        ("ip", r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}\b"),
        ("ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}\b"),
        ("card", r"\b[0-9]{13,19}\b"),
        ("card", r"\b[0-9]{4}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}\b"),
        ("phone", r"(?<![\w+])\+?[0-9]{7,15}\b"),
        (
            "phone",
            r"(?<![\w+])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?)?[0-9]{3,4}[ .-][0-9]{4}\b",
        ),
        ("phone", r"(?<![\w+])\+?[0-9]{1,5}(?:[ ./-][0-9]{2,8}){1,5}\b"),
        ("national_id", r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    )
]

# Keywords that often appear near each kind of PII. Those under None indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "login"),
    "card": ("card", "credit", "debit", "payment", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    None: (
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "version",
        "build",
        "ref",
        "total",
    ),
}
_CONTEXT_CHARACTERS = 40
_PUNCTUATION_CHARS = " .-/:+(@["

# Prefilter: every span contains a match of this pattern, and no span crosses a line break.
TRIGGER_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]"
_TRIGGER_REGEX = re.compile(TRIGGER_PATTERN)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans (leftmost, non-overlapping per kind) and candidate spans in `text`."""
    base_spans, candidates = [], set()
    for start, end in _iter_trigger_lines(text):
        for kind, (pattern, is_valid) in _BASE_DETECTORS.items():
            matches = pattern.finditer(text, start, end)
            base_spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
        for kind, pattern in _CANDIDATE_PATTERNS:
            matches = pattern.finditer(text, start, end)
            candidates.update(Span(kind, *match.span()) for match in matches)
    return base_spans, sorted(candidates)


def extract_features(text: str, span: Span) -> list[int]:
    """Return the format and context features of a candidate span."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    context_words = (
        re.findall(r"\w+", before.lower())[-3:] + re.findall(r"\w+", after.lower())[:1]
    )
    format_features = [
        *(span.kind == kind for kind in KINDS),
        *(value.count(char) for char in _PUNCTUATION_CHARS),
        len(value),
        len(digits),
        sum(map(str.isalpha, value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        int(digits[:1] or 0),
        passes_luhn(digits),
        _has_valid_octets(value),
        span.kind == "iban" and iban_remainder(value) == 1,
        value[-1].isalpha(),
    ]
    context_features = [
        any(word in CONTEXT_KEYWORDS[span.kind] for word in context_words),
        any(word in CONTEXT_KEYWORDS[None] for word in context_words),
        bool(re.search(r"[0-9)] $", before)),
        bool(re.search(r"[0-9][.,/:-]$", before)),
        bool(re.match(r" [0-9]", after)),
        bool(re.match(r"[.,/:-][0-9]", after)),
    ]
    return [
        min(feature, FEATURE_LEVELS - 1)
        for feature in format_features + context_features
    ]


FEATURE_COUNT = len(extract_features("0", Span("card", 0, 1)))


def _iter_trigger_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while trigger := _TRIGGER_REGEX.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.end())
        end = len(text) if end < 0 else end
        yield start, end
