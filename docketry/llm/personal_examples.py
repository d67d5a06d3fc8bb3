"""Synthetic training examples for the personal-data model, for use when no manually labelled data exists.

Synthetic entities of each kind, and unlabelled look-alikes (hard negatives), are inserted into lines of ordinary text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from docketry.llm.span_crf import Example, Span

CONTEXT_WORDS = 9

# Values to sample for each template placeholder. "{d4}" expands to four digits; a word list yields one of its words.
_PLACEHOLDER_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "w": string.ascii_letters + string.digits,
    "W": string.ascii_uppercase + string.digits,
    "octet": [str(number) for number in range(256)],
    "given": """Ahmed Alice Ana Andrea Anna Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
        Fatima Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Lucas
        Luis Maria Marie Mary Michael Mohammed Nicolas Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah
        Sophie Stefan Susan Thomas Ursula William""".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Way".split(),
    "title": """Annual Apache Chapter Commons Creative General Guide January License Monday National New Public Report
        Software States University Version""".split(),
}
_PLACEHOLDER = re.compile(r"\{([a-zA-Z]+?)(\d*)\}")

# Each entry holds an entity kind (None for hard negatives), its possible prefixes, and its value templates.
_ENTITY_TEMPLATES = [
    (
        "email",
        ["", "", "email: ", "write to "],
        ["{a5}@{a7}.com", "{a4}.{d2}@{a4}{d}.{a7}.org", "{A}.{a6}@{a5}.de"],
    ),
    ("ip", ["", "", "host ", "from IP "], ["{octet}.{octet}.{octet}.{octet}"]),
    (
        "phone",
        ["", "", "call ", "Tel: ", "phone "],
        [
            *(
                "+1 ({d3}) {d3}-{d4}",
                "+{n}{d} {d2} {d4} {d4}",
                "+{n}{d10}",
                "+1-{d3}-{d3}-{d4}",
            ),
            *("({d3}) {d3}-{d4}", "{d3}-{d3}-{d4}"),
        ],
    ),
    (
        "phone",
        ["call ", "Tel: ", "phone ", "fax "],
        ["{d3}.{d3}.{d4}", "0{d2} {d4} {d4}", "{d10}", "{d3}-{d4}"],
    ),
    (
        "account",
        ["", "", "card ", "account ", "IBAN "],
        [
            "{d16}",
            "{d4} {d4} {d4} {d4}",
            "{d4}-{d4}-{d4}-{d4}",
            "{A2}{d2} {d4} {d4} {d4} {d4} {d2}",
        ],
    ),
    ("ssn", ["", "SSN ", "SSN: ", "social security number "], ["{d3}-{d2}-{d4}"]),
    (
        "birthdate",
        ["born ", "born on ", "DOB: ", "date of birth "],
        ["19{d2}-0{n}-1{d}", "{n}/1{d}/19{d2}"],
    ),
    (
        "name",
        ["", "contact ", "signed by "],
        ["{given} {A}{a6}", "{given} {A}. {A}{a5}", "{given} {A}{a4}-{A}{a5}"],
    ),
    ("name", [""], ["{given} {A}{a6}"]),
    (
        "name",
        ["Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. ", "my name is "],
        ["{A}{a5}", "{A}{a4} {A}{a6}"],
    ),
    (
        "address",
        ["", "lives at ", "address: "],
        [
            f"{{n}}{{d{digits}}} {name} {{street}}"
            for digits in (1, 2, 3)
            for name in ("{A}{a5}", "{A}{a4} {A}{a4}")
        ],
    ),
    (
        "secret",
        [
            'token = "',
            'TOKEN = "',
            "token: ",
            "api_key=",
            'secret = "',
            "password: ",
            "Bearer ",
        ],
        ["{x40}", "{x40}", "{X40}", "{x32}", "{w30}{d}", "{w12}{d}"],
    ),
    ("secret", ["", "key "], ["AKIA{W15}{d}", "ghp_{w35}{d}"]),
    (
        None,
        ["", "", "on ", "in ", "version ", "page ", "order ", "about "],
        [
            *(
                "{n}",
                "{n}{d}",
                "{n}{d2}",
                "{d4}",
                "{d6}",
                "{d8}",
                "{d10}",
                "{n}.{d}",
                "{n}.{d2}.{d}",
                "{n}{d}.{d2}",
            ),
            *(
                "20{d2}-0{n}-1{d}",
                "{n}/1{d}/20{d2}",
                "19{d2}-20{d2}",
                "{n},{d3},{d3}",
                "1{d}:{d2}",
                "{A2}-{d4}",
            ),
            *("978-{d}-{d2}-{d6}-{d}", "{d2} {d2} {d2}", "{a3}{d}"),
        ],
    ),
    (None, ["commit ", "checksum ", "sha1 ", ""], ["{x40}", "{x32}", "{x7}"]),
    (
        None,
        ["", "the ", "in "],
        [
            "{title} {title}",
            "{A3} {title} {title}",
            "{n}{d} {title} {d4}",
            "{A}{a5}",
            "{A4} {A6} {A2}",
        ],
    ),
    (None, ["", "", "the "], ["{A}{a5} {A}{a4}"]),
]


def generate_synthetic_examples(
    lines: Sequence[str], num_examples: int = 4_000, seed: int = 0
) -> list[Example]:
    """Generate labelled examples with context sampled from ``lines``, which should contain no personal data."""
    rng = Random(seed)
    contexts = [words for line in lines if (words := line.split())] or [[]]

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(_PLACEHOLDER_ALPHABETS[match[1]], k=int(match[2] or 1))
        )

    examples = []
    for _ in range(num_examples):
        kind, prefixes, templates = rng.choice(_ENTITY_TEMPLATES)
        prefix = rng.choice(prefixes)
        value = _PLACEHOLDER.sub(expand_placeholder, rng.choice(templates))
        words = rng.choice(contexts)
        position = rng.randint(0, len(words))
        left_context = " ".join(
            [
                *words[max(position - rng.randint(0, CONTEXT_WORDS), 0) : position],
                prefix,
            ]
        )
        suffix = '"' if prefix.endswith('"') else rng.choice(["", "", ",", "."])
        right_context = " ".join(
            [suffix, *words[position : position + rng.randint(0, CONTEXT_WORDS)]]
        )
        spans = (
            [Span(kind, len(left_context), len(left_context) + len(value))]
            if kind
            else []
        )
        examples.append(Example(left_context + value + right_context, spans))
    return examples
