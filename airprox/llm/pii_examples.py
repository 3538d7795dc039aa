"""Synthetic labelled training data for the default PII model. All values are randomly generated, not real PII.

Template placeholders: `#` is a digit, `x` a hex digit, `^` an uppercase letter, `*` an alphanumeric and `~` a word.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from airprox.llm.pii_spans import CUE_WORDS, Span, iban_remainder

# Formats that are PII in any context, unless a cue word indicates otherwise.
PII_TEMPLATES = {
    "mailbox": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~{at}~.~.de",
        "é~.##@~.~.com",
        "~ü~@~.fr",
        "~ @ ~.com",
    ],
    "telephone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0### #######",
        "0##/#######",
        "(0##) ### ####",
    ],
    "account": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "####.####.####.####",
        "IBAN",
    ],
    "identity": ["###-##-####"],
    "device": [
        "xx:xx:xx:xx:xx:xx",
        "xx-xx-xx-xx-xx-xx",
        "2001:xxx:xxxx::xxxx",
        "fe80::xxxx:xxx:xxxx:xxxx",
        "2xxx" + ":xxxx" * 7,
    ],
    "secret": ["sk_" + "*" * 32, "*" * 40, "^^^^" + "^#" * 8],
}
# Formats that are PII only when preceded by a cue word.
CONTEXTUAL_PII_TEMPLATES = {
    "telephone": ["##########", "###-####", "### ### ###"],
    "identity": ["#########", "### ## ####"],
    "secret": ["x" * 32, "x" * 40, "x" * 64, "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"],
}
NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "19## 19## 20## 20##",
    "1#:##:##",
    "20##-1#-0# 0#:##:##",
    "#.##.###",
    "##.##.##",
    "####.##",
    "#.########",
    "#.################",
    "# ### ###",
    "## ### ###",
    "###-###",
    "##-##-##",
    "## ## ## ##",
    "#######",
    "########",
    "17###########",
    "978##########",
    "978-#-###-#####-#",
    "#####-####",
    "^^####-^^##",
    "^^## #### ####",
    "~ at ~.com",
    "~ at ~.~",
    "~-~-~-20##",
    "~_~_~_v#",
    "/~/20##/0#/~-~",
    "~/~/~#",
]
CUE_SEPARATORS = [
    " ",
    ": ",
    " is ",
    " = ",
    "=",
    " no. ",
    " number ",
    " #",
    ' = "',
    ': "',
]
VALUE_SUFFIXES = [" ", " ", " ", ". ", ", ", "\n", "!! ", ") ", "; "]
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "x": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `(text, spans)` pairs. Each short text contains one value, whose span is listed only if it is PII."""
    rng = random.Random(seed)
    for _ in range(count):
        kind, cue_group, template = _random_example_spec(rng)
        separator = rng.choice(CUE_SEPARATORS)
        cue_text = (
            rng.choice(CUE_WORDS[cue_group].split()) + separator if cue_group else ""
        )
        prefix = (
            "".join(
                _random_word(rng) + rng.choice(VALUE_SUFFIXES)
                for _ in range(rng.randrange(6))
            )
            + cue_text
        )
        value = (
            _random_iban(rng) if template == "IBAN" else _fill_template(template, rng)
        )
        suffix = '"' * cue_text.endswith('"') + rng.choice(
            [rng.choice(VALUE_SUFFIXES) + _random_word(rng)] * 5 + [""]
        )
        yield prefix + value + suffix, (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _random_example_spec(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Sample a `(PII kind, cue group, template)` tuple. The kind and cue group may each be None."""
    kind = rng.choice(list(PII_TEMPLATES))
    contextual_kind = rng.choice(list(CONTEXTUAL_PII_TEMPLATES))
    draw = rng.random()
    if draw < 0.4:
        return kind, rng.choice([kind, None]), rng.choice(PII_TEMPLATES[kind])
    if draw < 0.5:
        return (
            contextual_kind,
            contextual_kind,
            rng.choice(CONTEXTUAL_PII_TEMPLATES[contextual_kind]),
        )
    if draw < 0.58:
        return (
            None,
            "other",
            rng.choice(
                PII_TEMPLATES["telephone"]
                + PII_TEMPLATES["account"][:-1]
                + PII_TEMPLATES["identity"]
            ),
        )
    return (
        None,
        rng.choice(["other", None]),
        rng.choice(
            CONTEXTUAL_PII_TEMPLATES[contextual_kind]
            if draw < 0.7
            else NON_PII_TEMPLATES
        ),
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        (
            _random_word(rng)
            if char == "~"
            else rng.choice(PLACEHOLDER_ALPHABETS.get(char, char))
        )
        for char in template
    )


def _random_iban(rng: random.Random) -> str:
    country, bban = _fill_template("^^", rng), _fill_template(
        rng.choice(["^^^^", "####"]) + "#" * rng.randint(10, 19), rng
    )
    iban = f"{country}{98 - iban_remainder(f'{country}00{bban}'):02}{bban}"
    return rng.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )
