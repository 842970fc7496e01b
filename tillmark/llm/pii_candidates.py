"""PII candidate generation: strict base patterns, high-recall candidate patterns, and feature extraction.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator

Span = tuple[str, int, int]

# Matches that pass their validator are PII regardless of context. The email pattern also consumes
# runs that have no domain, to avoid rescanning them from every character.
BASE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: all(map(_is_byte, value.split("."))),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 13 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}

_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-|eyJ"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_NAME = r"[A-ZÀ-Þ][a-zß-ÿ'-]{1,30}"
_TITLES = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Dear|[Nn]ame(?: is|:))\.? "
_PLACE = rf"(?:de la |de l'|del |des |de |du )?{_NAME}(?: {_NAME}){{0,2}}"
_TOWN = rf"(?:, (?:\d{{5}} {_NAME}|{_PLACE}, [A-Z]{{2}} \d{{5}}))?"

# English and French addresses put the house number before the street; German and Spanish ones put it after.
_STREET_AFTER_NUMBER = (
    rf"{_PLACE} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd|Drive|Court|Place|Square|Terrace|Way)"
    rf"|(?:rue|avenue|boulevard|place|chemin|allée) {_PLACE}"
)
_STREET_BEFORE_NUMBER = rf"{_NAME}(?: Straße|straße|strasse|str\.|weg|platz|gasse|allee)|(?:Calle|Avenida|Plaza|Paseo) {_PLACE},?"

# High-recall patterns as (kind, prefilter, pattern). Every match contains the prefilter, so texts without it can be
# skipped. Group 1 is the span. Spans from different patterns may overlap, as may those from one lookahead pattern.
CANDIDATE_PATTERNS = (
    (
        "mailbox",
        r"@|[\[(]at[\])]| at [\pL\d-]+(?:\.\pL| ?[\[(]?dot\b)",
        rf"(?<![\w.+-])([\w.+-]{{1,64}}+(?: ?[\[(]at[\])] ?| at | ?@ ?)[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}})",
    ),
    ("telephone", r"\d", r"(?<![\w+(])([+(]?\d[\d ()./-]{5,18}\d)(?![\d.]?\d)"),
    (
        "telephone",
        r"\d",
        r"(?<![\w+(])((?:\+\d{1,3} ?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4})(?!\d)",
    ),
    (
        "payment",
        r"\d",
        r"(?<!\d)(?=(\d{4}([ .-]?)(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\d))",
    ),
    ("host", r"\d", r"(?<!\d)(?=(\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3})(?!\d))"),
    (
        "host",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])([0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
    ),
    ("account", r"\d", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b"),
    (
        "identity",
        r"\d",
        r"(?<![\w-])(\d{3}([ -]?)\d{2}\2\d{4}|[A-Z]{1,2}\d{7,8})(?![\w-])",
    ),
    ("birthday", r"\d", r"(?<![\w./-])(\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\2\d{4})(?!\w)"),
    (
        "secret",
        r"[:=]",
        r"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|key)["']? ?[:=] ?["']?([^\s"']{3,}[^\s"'.,;])""",
    ),
    (
        "secret",
        rf"\d|{_KEY_PREFIXES}",
        rf"(?<![\w+-])(?={_KEY_PREFIXES}|[A-Za-z_+-]*+\d)([A-Za-z0-9_+-]{{20,}}+)",
    ),
    ("name", rf"\b{_TITLES}", rf"\b{_TITLES}({_NAME}(?: {_NAME})?)\b"),
    (
        "address",
        r"\d",
        rf"(\d(?<!\w\d)\d{{0,4}}[A-Za-z]?,? (?:{_STREET_AFTER_NUMBER}){_TOWN})\b",
    ),
    ("address", r"\d", rf"\b((?:{_STREET_BEFORE_NUMBER}) \d{{1,4}}[a-z]?{_TOWN})\b"),
)

KINDS = (*BASE_PATTERNS, *dict.fromkeys(kind for kind, _, _ in CANDIDATE_PATTERNS))
PREFILTER_PATTERN = "|".join(
    dict.fromkeys(prefilter for _, prefilter, _ in CANDIDATE_PATTERNS)
)

# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "mailbox": "email mail write contact reach send",
    "telephone": "call phone tel telephone mobile cell fax dial ring whatsapp telefon téléphone teléfono",
    "payment": "card visa mastercard amex credit debit karte carte tarjeta",
    "host": "ip ipv address host server client login connection",
    "account": "iban account bank transfer konto compte cuenta",
    "identity": "ssn social security passport licence taxpayer",
    "birthday": "born birth birthday dob geboren né née nacido nacida",
    "secret": "password passwd pwd pass secret token key bearer credentials",
    "name": "mr mrs ms dr prof herr frau mme sr sra name",
    "address": "address live lives lived resides deliver ship send moved wohnt anschrift adresse habite vive dirección",
}
NON_PII_KEYWORDS = (
    "order invoice isbn version build release serial part ticket tracking ref model section page pages chapter commit "
    "checksum sha md hash total price population year years published updated sku doi look arrived"
)
# Generic words that appear in place of a real name or secret.
PLACEHOLDERS = (
    "sir madam customer team reader friend friends colleagues all none null true false required changeme example "
    "your redacted string value"
)

FEATURE_NAMES = (
    *(f"is_{kind}" for kind in CONTEXT_KEYWORDS),
    *(
        "length",
        "digits",
        "letters",
        "capitals",
        "spaces",
        "dots",
        "dashes",
        "brackets",
        "symbols",
        "entropy",
    ),
    *(
        "groups",
        "first_group",
        "last_group",
        "leading_zero",
        "leading_plus",
        "years",
        "valid",
        "placeholder",
    ),
    *("cue_distance", "harmless_distance", "attached"),
)

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 5
_COMPILED_BASE_PATTERNS = {
    kind: (re.compile(pattern), validator)
    for kind, (pattern, validator) in BASE_PATTERNS.items()
}
_COMPILED_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern)) for kind, _, pattern in CANDIDATE_PATTERNS
]
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[0-9]+")
_ATTACHED_BEFORE = re.compile(r"(?:[$€£#/]|\d[.,-])\Z")
_ATTACHED_AFTER = re.compile(r"[%/]|[.,-]\d")


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each base pattern that pass its validator."""
    rules = (
        (kind, *rule)
        for kind, rule in _COMPILED_BASE_PATTERNS.items()
        if kind != "email" or "@" in text
    )
    return [
        (kind, *match.span())
        for kind, regex, validator in rules
        for match in regex.finditer(text)
        if validator(match[0])
    ]


def find_candidate_spans(text: str, base_spans: list[Span]) -> Iterator[Span]:
    """Return the candidate pattern matches that are not fully covered by ``base_spans``."""
    covered = bytearray(len(text))
    for _, start, end in base_spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = {
        (kind, *match.span(1))
        for kind, regex in _COMPILED_CANDIDATE_PATTERNS
        for match in regex.finditer(text)
    }
    return (span for span in sorted(candidates) if covered.find(0, *span[1:]) >= 0)


def extract_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Return a candidate's kind, format and context features, in ``FEATURE_NAMES`` order."""
    value = text[start:end]
    digit_groups = _NUMBER.findall(text, start, end) or [""]
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    context_words = _WORD.findall(left_context.lower())[::-1][:_CONTEXT_WORDS]
    return [
        *(float(kind == feature_kind) for feature_kind in CONTEXT_KEYWORDS),
        len(value),
        *(
            sum(map(predicate, value))
            for predicate in (str.isdigit, str.isalpha, str.isupper)
        ),
        *(sum(map(value.count, chars)) for chars in (" ", ".", "-/", "()[]", "<>{}$*")),
        -sum(count * math.log2(count / len(value)) for count in Counter(value).values())
        / len(value),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        float(digit_groups[0].startswith("0")),
        float(value.startswith("+")),
        sum(len(number) == 4 and "1900" <= number <= "2099" for number in digit_groups),
        float(_is_valid(kind, value)),
        float(not set(_WORD.findall(value.lower())).isdisjoint(PLACEHOLDERS.split())),
        _keyword_distance(context_words, CONTEXT_KEYWORDS[kind]),
        _keyword_distance(context_words, NON_PII_KEYWORDS),
        float(
            bool(
                _ATTACHED_BEFORE.search(left_context[-2:])
                or _ATTACHED_AFTER.match(text, end)
            )
        ),
    ]


def _keyword_distance(words: list[str], keywords: str) -> int:
    keyword_list = keywords.split()
    return next(
        (distance for distance, word in enumerate(words) if word in keyword_list),
        _CONTEXT_WORDS,
    )


def _is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or format validation for its kind, or False if there is none."""
    match kind:
        case "payment":
            return _passes_luhn(value)
        case "account":
            iban = value.replace(" ", "")
            return (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
        case "host":
            try:
                return not ipaddress.ip_address(
                    value.replace("[.]", ".")
                ).is_unspecified
            except ValueError:
                return False
        case "mailbox":
            return bool(re.search(r"\W(com|org|net|edu|gov|io|de|fr|es|uk)\Z", value))
        case "secret":
            return bool(re.match(_KEY_PREFIXES, value))
    return False


def _extract_digits(value: str) -> str:
    return "".join(_NUMBER.findall(value))


def _passes_luhn(value: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(product // 10 + product % 10 for product in weighted_digits) % 10 == 0


def _is_byte(number: str) -> bool:
    return int(number.lstrip("0")[:4] or 0) <= 255
