"""Executor-side PII detection: rule-based matching, candidate span generation and feature extraction."""

from __future__ import annotations

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

RULE_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching linear-time on long runs without changing the matches.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = r"(?:@| @ | ?[\[({]at[\])}] ?| at )"
DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
# High-recall, low-precision patterns. Matches from different patterns may overlap.
CANDIDATE_PATTERNS = [
    (
        "mailbox",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{AT}[\w-]{{1,63}}+(?:{DOT}[\w-]{{1,63}}+){{1,8}}",
            re.IGNORECASE,
        ),
    ),
    (
        "telephone",
        re.compile(
            r"[(0-9](?<![\w(].)[0-9]{0,11}+(?:(?:[ ./-]|\) ?| ?\()[0-9]{2,8}+){0,4}(?<=[0-9]{2})(?!\w)"
        ),
    ),
    (
        "account",
        re.compile(
            r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4,6}){2,3})(?!\w)"
        ),
    ),
    (
        "account",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
        ),
    ),
    ("identity", re.compile(r"[0-9](?<!\w.)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?!\w)")),
    (
        "device",
        re.compile(
            r"(?<![\w:-])[0-9A-Fa-f]{1,4}+(?:(?:::?|-)[0-9A-Fa-f]{1,4}+){2,7}(?!\w)"
        ),
    ),
    (
        "secret",
        re.compile(
            r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+=*"
        ),
    ),
]
MODEL_KINDS = tuple(dict.fromkeys(kind for kind, _ in CANDIDATE_PATTERNS))
MIN_CANDIDATE_LENGTH = 7

# Every span contains a match for this pattern, and no span crosses a line break.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]| (?i:dot) |:[A-Fa-f:]"
PREFILTER_TO_LINE_END = re.compile(rf"(?:{PREFILTER_PATTERN}).*")

# Preceding words that suggest a span's PII kind. The last group suggests a non-PII number.
CUE_WORDS = {
    "mailbox": "contact email mail reach write",
    "telephone": "call cell fax mobile phone ring tel telefon telephone teléfono téléphone",
    "account": "account bank card carte iban karte konto mastercard pay tarjeta visa",
    "identity": "insurance passport security social ssn tax taxpayer",
    "device": "address client device host ip mac",
    "secret": "api auth bearer credential key password secret token",
    "other": "build checksum commit date digest hash invoice isbn item md order part price ref release serial sha sku "
    "timestamp total tracking version",
}
CUE_GROUP = {
    word: group
    for group, words in enumerate(CUE_WORDS.values())
    for word in words.split()
}
CONTEXT_CHARS = 40
DATE = re.compile(
    r"(?:19|20)\d\d\D[01]\d\D[0-3]\d|[0-3]?\d\D[0-3]?\d\D(?:19|20)\d\d|(?:(?:1[5-9]|20)\d\d(?:\D|$)){2,}"
)
NEIGHBOUR_CHAR_GROUPS = (
    "",
    " \n\t",
    "\"'`",
    "([<{",
    ")]>}",
    ".,;!?",
    ":=",
    "/\\",
    "-_",
    "$€£%",
    "+#",
)


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def find_candidate_lines(text: str) -> list[tuple[int, int]]:
    return [
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in PREFILTER_TO_LINE_END.finditer(text)
    ]


def find_rule_spans(text: str, start: int, stop: int) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    position = start if text.find("@", start, stop) >= 0 else stop
    while match := EMAIL.match(text, position, stop) or NEXT_EMAIL.search(
        text, position, stop
    ):
        yield "email", *match.span()
        position = match.end()
    for match in IP.finditer(text, start, stop):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text, start, stop):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text, start, stop):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def find_candidate_spans(text: str, start: int, stop: int) -> Iterator[Span]:
    for kind, pattern in CANDIDATE_PATTERNS:
        for match in pattern.finditer(text, start, stop):
            if len(match[0]) >= MIN_CANDIDATE_LENGTH:
                yield kind, *match.span()


def _neighbour_group(char: str) -> int:
    return next(
        (group for group, chars in enumerate(NEIGHBOUR_CHAR_GROUPS) if char in chars),
        len(NEIGHBOUR_CHAR_GROUPS),
    )


def extract_features(text: str, span: Span) -> list[int]:
    """Return a feature vector of small integers describing a candidate span's format and context."""
    kind, start, end = span
    value = text[start:end]
    digits = _extract_digits(value)
    tokens = re.findall("[A-Za-z0-9]+", value) or [""]
    alnum = "".join(tokens)
    token_lengths = list(map(len, tokens))
    cue_proximity = [0] * len(CUE_WORDS)
    context_words = re.findall(
        r"[^\W\d_]+", text[max(0, start - CONTEXT_CHARS) : start].lower()
    )[-4:]
    for proximity, word in enumerate(context_words, 5 - len(context_words)):
        if word in CUE_GROUP:
            cue_proximity[CUE_GROUP[word]] = proximity
    char_contexts = (text[max(0, start - 2) : start][::-1], text[end : end + 2])
    neighbours = (context[:1] for context in char_contexts)
    return [
        MODEL_KINDS.index(kind),
        len(value),
        len(digits),
        len(alnum) - len(digits),
        sum(map(str.isupper, alnum)),
        *(
            len(token_lengths),
            token_lengths[0],
            token_lengths[-1],
            min(token_lengths),
            max(token_lengths),
        ),
        *(
            sum(map(value.count, separators))
            for separators in (" ", ".", "-", ":", "/", "([{", "@", [" dot "])
        ),
        value.startswith("0"),
        bool(re.fullmatch("[0-9A-Fa-f]+", alnum)),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        15 <= len(alnum) <= 34 and iban_remainder(alnum) == 1,
        bool(DATE.match(value)),
        *map(_neighbour_group, neighbours),
        *(bool(re.fullmatch(r"[.,:/-]\w", context)) for context in char_contexts),
        *cue_proximity,
    ]
