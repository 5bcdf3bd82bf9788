"""Strict and candidate PII patterns, and feature extraction for candidate spans."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")


class Span(NamedTuple):
    """A text range in code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(text: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    compact = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 16 <= len(extract_digits(text)) <= 19 and passes_luhn(extract_digits(text))


class _PatternMatcher(NamedTuple):
    """A regex with a cheap prefilter (``hint``) and a validator for each match (``accepts``)."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[str], bool] = bool


# Strict patterns. The email pattern also consumes runs without an @, and the IP pattern matches
# only at the start of a number. Neither changes the results, but both keep matching time linear.
_BASE_MATCHERS = (
    _PatternMatcher(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    _PatternMatcher("ip", r"\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    _PatternMatcher("card", "[0-9]", r"[0-9](?:[ -]?[0-9])+", _is_card),
    _PatternMatcher(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
)

# Loose candidate patterns. They produce many false positives, and their matches can overlap.
_AT = r"(?: ?(?:@|[\[(]at[\])]) ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_MATCHERS = (
    _PatternMatcher(
        "email",
        r"@|at[\])]|dot[\]) ]",
        rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}))",
    ),
    _PatternMatcher(
        "ip", ":", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    _PatternMatcher("card", "[0-9]", r"\b[0-9]{13,19}\b"),
    _PatternMatcher("card", "[0-9]", r"\b[0-9]{4}(?:[ -][0-9]{4,6}){2,3}\b"),
    _PatternMatcher(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-][0-9]{2,8}){1,4}(?!\w)",
    ),
    _PatternMatcher("phone", "[0-9]", r"\b[0-9]{7,12}\b"),
    _PatternMatcher("ssn", "[0-9]", r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
    _PatternMatcher(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    _PatternMatcher(
        "secret", "[0-9]", r"(?<![\w-])(?=[A-Za-z_-]{0,64}[0-9])[A-Za-z0-9_-]{16,}"
    ),
    _PatternMatcher("secret", "AKIA", r"\bAKIA[A-Z0-9]{16}\b"),
    _PatternMatcher(
        "secret", "[=:]", r"""[=:] ?["']?([^\s"',;=:]{5,255}[^\s"',;=:.])"""
    ),
)

# Context keywords that precede each PII kind, and those that precede non-PII numbers and codes.
_CUES = {
    "email": r"mail|contact|write|reach",
    "ip": r"\bip\b|address|host|client|server",
    "card": r"card|visa|amex|pay|credit|debit",
    "phone": r"phone|\btel\b|call|mobile|fax|dial",
    "ssn": r"ssn|social|taxpayer",
    "iban": r"iban|account|bank|transfer",
    "secret": r"pass(word|wd|phrase)|pwd|secret|token|key|bearer",
}
_NON_PII_CUES = (
    r"order|invoice|isbn|version|serial|\bref|tracking|commit|checksum|\bsha|date|price|page|total"
    r"|\bid\b|item|part"
)
# Prefixes of common access keys and API tokens.
_KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_live_", "xoxb-")
_DATE_OR_YEARS = r"(19|20)\d\d\D(\d\d\D\d\d|(19|20)\d\d)|\d\d\D\d\d\D(19|20)\d\d"
_CONTEXT_CHARS = 24

FEATURES = (
    *(f"is_{kind}" for kind in KINDS),
    *("length", "digits", "capitals", "letters", "is_hex", "variety", "groups"),
    *(
        "first_group",
        "last_group",
        "spaces",
        "dashes",
        "dots",
        "colons",
        "has_at",
        "has_slash",
    ),
    *("leading_zero", "checksum", "key_prefix", "is_date"),
    *("cue", "harmless_cue", "assigned", "number_beside"),
)


def base_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation."""
    return list(_find_spans(_BASE_MATCHERS, text))


def find_candidate_spans(text: str) -> list[Span]:
    return list(dict.fromkeys(_find_spans(_CANDIDATE_MATCHERS, text)))


def extract_features(text: str, span: Span) -> dict[str, float]:
    """Compute a candidate span's ``FEATURES`` from its kind, format and context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    groups = re.findall(r"\w+", value) or [""]
    digits = extract_digits(value)
    return {
        **{f"is_{kind}": kind == span.kind for kind in KINDS},
        "length": len(value),
        "digits": len(digits),
        "capitals": sum(map(str.isupper, value)),
        "letters": sum(map(str.isalpha, value)),
        "is_hex": bool(re.fullmatch("[0-9a-fA-F]+", value)),
        "variety": len(set(value)) / len(value),
        "groups": len(groups),
        "first_group": len(groups[0]),
        "last_group": len(groups[-1]),
        "spaces": value.count(" "),
        "dashes": value.count("-"),
        "dots": value.count("."),
        "colons": value.count(":"),
        "has_at": bool(re.search(r"@|[\[(]at| dot ", value)),
        "has_slash": "/" in value,
        "leading_zero": digits.startswith("0"),
        "checksum": (span.kind == "card" and passes_luhn(digits))
        or (span.kind == "iban" and iban_remainder(value) == 1),
        "key_prefix": value.startswith(_KEY_PREFIXES),
        "is_date": bool(re.fullmatch(_DATE_OR_YEARS, value)),
        "cue": bool(re.search(_CUES[span.kind], left_context)),
        "harmless_cue": bool(re.search(_NON_PII_CUES, left_context)),
        "assigned": left_context.rstrip(" \"'").endswith(("=", ":")),
        "number_beside": bool(
            re.search(r"\d\W\Z", left_context) or re.match(r"\W\d|@", right_context)
        ),
    }


def _find_spans(matchers: tuple[_PatternMatcher, ...], text: str) -> Iterator[Span]:
    matched_hints = {
        hint for hint in {matcher.hint for matcher in matchers} if re.search(hint, text)
    }
    for matcher in matchers:
        for match in (
            re.finditer(matcher.pattern, text) if matcher.hint in matched_hints else ()
        ):
            # If the pattern has a capture group, the value is that group, not the whole match.
            start, end = match.span(match.lastindex or 0)
            if matcher.accepts(text[start:end]):
                yield Span(matcher.kind, start, end)
