"""Synthetic training data for the span classifier, for corpora without PII labels.

Randomly generated values are inserted into real prose: PII of each kind, and non-PII
look-alikes such as versions, order numbers and checksums.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from random import Random

from curbcast.llm.pii_candidates import (
    PII_CONTEXT_WORDS,
    NON_PII_CONTEXT_WORDS,
    API_KEY_PREFIXES,
    Span,
    iban_remainder,
    luhn_remainder,
)

# Each placeholder in a template is replaced with a random character from its character set.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "2345678",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
    "$": string.ascii_uppercase + "234567",
}
# Templates for values that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~##@~~~~~.org",
        "~~~~~ [at] ~~~~ [dot] com",
        "~~~~ at ~~~~~~ dot net",
        "~~~.~~~~~(at)~~~~.de",
        "~~~~~~ @ ~~~~~.com",
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#.1##.%#.%#",
        "%#[.]1##[.]%#[.]#",
        "2001:&&&:&&&&::&&&&:&&&",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###.####.####.####",
        "37##-######-#####",
    ),
    "phone": (
        "+1 (%##) ###-####",
        "(%##) ###-####",
        "%##-###-####",
        "+44 ## #### ####",
        "0% ## ## ## ##",
        "%##.###.####",
    ),
    "ssn": ("%##-%#-%###",),
    "iban": ("DE00##################", "GB00 ^^^^ #### #### #### ##"),
    "secret": ("$" * 16, "*" * 24, "*" * 36),
    "address": (
        "%## ^~~~~ Street",
        "%### ^~~~ ^~~~~~ Ave",
        "%b ^~~~~~~ Road",
        "%# rue de la ^~~~",
        "Calle ^~~~~ %#",
        "^~~~~straße %#",
        "^~~~~~weg %a",
    ),
}
# Templates for values that are PII only after a PII context word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "0## #######", "%## ### ####"),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "*" * 12,
        "*" * 28,
        "^~~~~~##!",
        "~~~~~~#",
    ),
    "name": (
        "^~~ ^~~",
        "^~~~ ^~~~~~",
        "^~~~~ ^. ^~~~",
        "^~~é ^~~~~-^~~~~",
        "^~~~ ^~~~ ^~~~~~~~",
    ),
    "birthdate": ("19%#-0%-1#", "1#.0%.19%#", "%/2%/19%#", "200#-11-0%"),
}
# Negative templates: those that need a non-PII context word, then those that are never PII.
_HARD_NEGATIVE_TEMPLATES = ("#.#.##.#", "%##-###-####", "%##-%#-%###", "1" + "#" * 15)
_NON_PII_TEMPLATES = (
    # Numbers: timestamps, ISBNs, table rows, times and versions.
    "1############",
    "978##########",
    "#### #### #### ####",
    "##:##:##",
    "#.#.9##.##",
    "#.#.#.#.#",
    "20##-0%-1# ####",
    # Prose: long words, website mentions, labels and quotations.
    "~" * 16,
    "^" + "~" * 22,
    "^" * 18,
    "~~~~~~-~~~~~-~~~~~~~",
    "~~~~ at ~~~~~.com",
    "~~~~: ~~~~~~~~",
    '"~~~~~~~ ~~~~"',
    # Technical text: settings, paths, part numbers, UUIDs and URLs.
    "~~~~~=~~~~~~",
    "/~~~/~~~~~/~~~~~~_~~~#",
    "^^##" + "#" * 12,
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "https://~~~~~.org/~~~~/####",
    "~~~~~ ~~~~~~~~",
)
_LABEL_SEPARATORS = (" ", ": ", "=", ' = "', " is ", '": "')


def generate_synthetic_examples(
    prose: Sequence[str], count: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield lines containing one or two synthetic values, each line paired with its PII spans."""
    rng = Random(0)
    for _ in range(count):
        line, spans = _sample_words(rng, prose), []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind, context_word, value = _generate_value(rng)
            separator = rng.choice(_LABEL_SEPARATORS) if context_word else ""
            line += f" {context_word}{separator}"
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            # Add a comma after a name, since its end is ambiguous if capitalised words follow.
            line += value + '"' * separator.endswith('"') + "," * (kind == "name")
        yield f"{line} {_sample_words(rng, prose)}", spans


def _sample_words(rng: Random, prose: Sequence[str]) -> str:
    words = rng.choice(prose).split() if prose else []
    start = rng.randint(0, len(words))
    return " ".join(words[start : start + rng.randint(0, 6)])


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random kind (None for non-PII), context word (possibly empty) and value."""

    def fill_template(templates: Sequence[str]) -> str:
        return "".join(
            rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
            for char in rng.choice(templates)
        )

    draw = rng.random()
    non_pii_word = rng.choice(NON_PII_CONTEXT_WORDS)
    if draw < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        context_word = rng.choice(["", rng.choice(PII_CONTEXT_WORDS[kind])])
        return (
            kind,
            context_word,
            _make_valid(rng, kind, fill_template(_UNAMBIGUOUS_TEMPLATES[kind])),
        )
    if draw < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        if draw < 0.55:
            return (
                kind,
                rng.choice(PII_CONTEXT_WORDS[kind]),
                fill_template(_AMBIGUOUS_TEMPLATES[kind]),
            )
        return (
            None,
            rng.choice(["", non_pii_word]),
            fill_template(_AMBIGUOUS_TEMPLATES[kind]),
        )
    if draw < 0.76:
        return None, non_pii_word, fill_template(_HARD_NEGATIVE_TEMPLATES)
    return None, rng.choice(["", "", non_pii_word]), fill_template(_NON_PII_TEMPLATES)


def _make_valid(rng: Random, kind: str, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return f"{value[:-1]}{-luhn_remainder(digits + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return rng.choice(API_KEY_PREFIXES) + value if kind == "secret" else value
