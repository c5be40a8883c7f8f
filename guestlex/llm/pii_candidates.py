"""Candidate span generation and feature extraction for PII detection.

Strict patterns with validation produce the *base* spans, which are always treated as PII. Looser patterns
generate many more candidates, which may overlap. Every pattern runs in time linear in the text length.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# Keywords that indicate the kind of a nearby value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo",
    "ip": "ip host server client login adresse servidor",
    "card": "card visa mastercard amex credit karte kreditkarte carte tarjeta",
    "phone": "phone call tel mobile fax telefon handy téléphone appelez teléfono móvil",
    "national_id": "ssn social passport taxpayer ausweis passeport pasaporte",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "token key secret password bearer apikey passwort clé clave contraseña",
    "harmless": "order invoice tracking isbn sku serial version release build commit sha md5 checksum uuid "
    "section page price total timestamp bestellung rechnung commande facture pedido factura",
}

_KEYWORD_TO_INDEX = {
    word: index
    for index, words in enumerate(CONTEXT_KEYWORDS.values())
    for word in words.split()
}
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_CONTEXT_CHARS = 40
_PUNCTUATION_CHARS = " .-:/,()+@[_"

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_LOOSE_DOMAIN = re.compile(
    rf"(?: ?@ ?| ?[\[(]at[\])] ?| at (?=[\w-]{{1,63}} dot ))[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,6}}",
    re.IGNORECASE,
)
_LOOSE_LOCAL_PART = re.compile(
    rf"(?<![\w%+-])[\w%+-]+(?:{_DOT}[\w%+-]+)*$", re.IGNORECASE
)
_DIGIT_GROUPS = re.compile(r"[+(]{0,2}[0-9]+(?:[ ()./-]{1,2}[0-9]+)*")
_DIGIT_GROUP = re.compile(r"[+(]{0,2}([0-9]+)")
_CANDIDATE_PATTERNS = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "secret": re.compile(
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}={0,2}"
    ),
}
# Allowed digit counts and maximum number of digit groups for each numeric kind.
_DIGIT_LIMITS = {
    "card": (range(13, 20), 5),
    "phone": (range(7, 16), 6),
    "national_id": (range(9, 10), 3),
}
_WORD = re.compile(r"[^\W_]+")

# Spans never cross a line break, and every line that contains a span matches this pattern.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| dot |::"


class Span(NamedTuple):
    """A half-open code point range [``start``, ``end``), with ``kind`` as an index into ``KINDS``."""

    start: int
    kind: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern, excluding those that fail validation."""
    spans, previous_end = [], 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        search_start = max(previous_end, text.rfind("@", previous_end, domain.start()))
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            spans.append(
                Span(start, KINDS.index("email"), previous_end := domain.end())
            )
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans.extend(
            _span(kind, match) for match in pattern.finditer(text) if is_valid(match[0])
        )
    return sorted(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that could be PII, including overlapping alternatives of different kinds or lengths."""
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL_PART.search(
            text, max(domain.start() - 80, 0), domain.start()
        ):
            yield Span(local_part.start(), KINDS.index("email"), domain.end())
    yield from (_span("ip", match) for match in _IP.finditer(text))
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        yield from (_span(kind, match) for match in pattern.finditer(text))
    for digit_run in _DIGIT_GROUPS.finditer(text):
        yield from _numbers(list(_DIGIT_GROUP.finditer(text, *digit_run.span())))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return features for a span's format, its adjacent characters, and its proximity to each kind's keywords."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = re.findall("[0-9]+", value)
    counts = Counter(value)
    digits = "".join(groups)
    sizes = [len(group) for group in groups] or [0]
    char_classes = (
        string.digits,
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.hexdigits,
    )
    proximity = [0.0] * len(CONTEXT_KEYWORDS)
    for weight, words in (
        (1.0, _WORD.findall(before.lower())[::-1]),
        (0.1, _WORD.findall(after.lower())),
    ):
        for distance, word in enumerate(words, 1):
            if (category_index := _KEYWORD_TO_INDEX.get(word)) is not None:
                proximity[category_index] = max(
                    proximity[category_index], weight / distance
                )
    return [
        *(span.kind == kind for kind in range(len(KINDS))),
        *(
            len(value),
            len(digits),
            len(groups),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
            int(digits[:2] or -1),
        ),
        *(
            sum(counts[char] for char in counts if char in chars) / len(value)
            for chars in char_classes
        ),
        *(counts[char] for char in _PUNCTUATION_CHARS),
        -sum(count * math.log2(count / len(value)) for count in counts.values())
        / len(value),
        len(set(digits)),
        _passes_validation(KINDS[span.kind], value, digits),
        *_extract_boundary_features(before[::-1]),
        *_extract_boundary_features(after),
        before.rstrip(" \"'").endswith(("=", ":")),
        *proximity,
    ]


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _span(kind: str, match: re.Match) -> Span:
    return Span(match.start(), KINDS.index(kind), match.end())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return (
        14 <= len(digits := _extract_digits(value)) <= 19
        and luhn_remainder(digits) == 0
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _numbers(groups: list[re.Match]) -> Iterator[Span]:
    """Yield every window of digit groups that fits a kind's digit limits, since two numbers may be adjacent."""
    for start_index, first_group in enumerate(groups):
        n_digits = 0
        for n_groups, last_group in enumerate(groups[start_index : start_index + 6], 1):
            n_digits += len(last_group[1])
            for kind, (digit_range, max_groups) in _DIGIT_LIMITS.items():
                if n_digits in digit_range and n_groups <= max_groups:
                    yield Span(first_group.start(), KINDS.index(kind), last_group.end())


def _passes_validation(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "card":
            return luhn_remainder(digits) == 0
        case "iban":
            return iban_remainder(value) == 1
        case "ip":
            return (
                ("::" in value or value.count(":") == 7)
                if ":" in value
                else _is_ip(value)
            )
        case "email":
            return re.search(rf"{_DOT}[^\W\d]{{2,}}$", value, re.IGNORECASE) is not None
    return False


def _extract_boundary_features(context: str) -> tuple[bool, ...]:
    """Classify a span's adjacent characters (nearest first) to distinguish whole values from substrings."""
    first, second = context[:1], context[1:2]
    has_nearby_digit = any(map(str.isdigit, context[:3]))
    return (
        first.isalnum(),
        first in ("", " "),
        first in ('"', "'"),
        has_nearby_digit,
        first != " " and second.isalnum(),
    )
