"""Synthetic labelled lines for training an initial span model when no annotated text is available.

All values are randomly generated. None belongs to a real person.
"""

import random
import re
import string
from collections.abc import Iterator

from dwellmark.llm.span_features import CONTEXT_KEYWORDS, ENTITY_KEYWORDS, luhn_sum
from dwellmark.llm.spans import Span

# Template syntax: # is any digit, % is a non-zero digit, and {name} is a random word of that category.
_DATE_TEMPLATES = (
    "{year}-{two}-{two}",
    "{two}/{two}/{year}",
    "{day}.{day}.{year}",
    "{day} {Month} {year}",
    "{Month} {day}, {year}",
)

# Each entry is (entity kind, context prefixes, value templates).
_POSITIVE_TEMPLATES = (
    (
        "email",
        ("", "", "email: ", "mail ", "write to ", "<"),
        (
            "{word}@{word}.{suffix}",
            "{word}.{word}@{word}.{suffix}",
            "{word}.##@{word}#.{word}.{suffix}",
            "{word}_{word}@{word}.{word}",
            "{word} at {word} dot {suffix}",
            "{given} dot {word} at {word} dot {suffix}",
            "{word} [at] {word} [dot] {suffix}",
            "{given}.{word} (at) {word} (dot) {suffix}",
            "{word} @ {word}.{suffix}",
            "{given}[at]{word}[dot]{suffix}",
            "{word} AT {word} DOT {suffix}",
            "{given} at {word} dot {suffix}",
        ),
    ),
    (
        "ip",
        ("", "", "ip ", "host: ", "server at "),
        (
            "{byte}.{byte}.{byte}.{byte}",
            "2###:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
            "2001:{hex}::{hex}",
            "fe80::{hex}:{hex}:{hex}:{hex}",
            "2001:{hex}:{hex}::{hex}:{hex}:{hex}",
        ),
    ),
    (
        "card",
        ("", "", "card ", "card number: ", "Visa "),
        (
            "%##############{check}",
            "%### #### #### ###{check}",
            "%###-####-####-###{check}",
            "%###.####.####.###{check}",
            "3### ###### ####{check}",
        ),
    ),
    (
        "phone",
        ("", "", "call ", "Tel: ", "phone ", "call me at "),
        (
            "+% (%##) %##-####",
            "+%# %# #### ####",
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
            "0% ## ## ## ##",
        ),
    ),
    (
        "phone",
        ("call ", "Tel: ", "Tel. ", "phone number is ", "Mobile: ", "fax "),
        (
            "%#########",
            "%##-####",
            "%## ### ####",
            "0%# #### ####",
            "0%## #######",
            "0%##/######",
        ),
    ),
    (
        "person",
        ("", "", "", "Dear ", "my name is ", "Dr. "),
        (
            "{Given} {Word}",
            "{Given} {Word}",
            "{Given} {Initial}. {Word}",
            "{Given} {Word}-{Word}",
            "{Given} {Given}",
            "{Given} {Given} {Word}",
            "{Given} O'{Word}",
        ),
    ),
    (
        "person",
        ("Mr. ", "Mrs. ", "Ms ", "Dr. ", "Dr ", "Prof. "),
        ("{Word}", "{Word} {Word}"),
    ),
    (
        "person",
        ("my name is ", "Name: ", "signed by ", "Sincerely, ", "patient "),
        ("{Word} {Word}",),
    ),
    (
        "address",
        ("", "", "lives at ", "Address: ", "ship to "),
        (
            "% {Word} {Street}",
            "%# {Word} {Street}",
            "%## {Word} {Street}",
            "%### {Word} {Street}",
            "%## {Word} {Word} {Street}",
            "%##{Initial} {Word} {Street}",
            "%## {Word} {Street}, {Unit} %#",
            "%# {Word} {Street}, {Word}, {Initial}{Initial} #####",
            "%### {Word} {Street}, {Word}, {Initial}{Initial} %####",
        ),
    ),
    (
        "national_id",
        ("", "SSN ", "SSN: ", "social security number "),
        ("%##-##-####", "0##-##-####"),
    ),
    (
        "national_id",
        ("SSN ", "SSN: ", "passport no. ", "passport "),
        ("%########", "%## ## ####", "{Initial}########"),
    ),
    (
        "birth_date",
        ("born ", "born on ", "DOB: ", "date of birth: ", "birthday is "),
        _DATE_TEMPLATES,
    ),
)

# Hard negatives: text that resembles PII but is not.
_NEGATIVE_TEMPLATES = (
    (("", "", "on ", "since "), _DATE_TEMPLATES),
    (
        ("", "", "version ", "page ", "at "),
        (
            "%",
            "%#",
            "%##",
            "%####",
            "{year}",
            "%.#",
            "%.#.#",
            "%.##.#",
            "{year}-{year}",
            "{two}:{two}",
            "{two}:{two}:{two}",
            "$%,###.##",
            "%,###,###",
            "%#-%##",
            "+%",
            "+%# ###",
            "%# {word} {street}",
            "%# {Word} {Word}",
            "@{word}",
            "{byte}.{byte}.{byte}",
            "9##.{byte}.{byte}.{byte}",
            "{byte}.{byte}.{byte}.3##",
            "{byte}.4##.{byte}.{byte}",
            "{word}.{suffix}",
            "{word} @ %#",
            "% %# % %## %#",
            "{hex}{hex}{hex}{hex}{hex}{hex}",
            "{word}={hex}{hex}{hex}",
            "{year}-{two}-{two} {two}:{two}:{two}",
            "{word}@{word}",
            "{word} dot {word}",
            "%## %## %## %##",
        ),
    ),
    (
        ("", "", "order "),
        (
            "%##############{wrong}",
            "%### #### #### ###{wrong}",
            "%###-####-####-###{wrong}",
            "%#########",
            "%########",
            "%######",
            "%###########",
            "978-#-##-######-#",
            "%#####################",
            "{Initial}########",
            "%##-####",
        ),
    ),
    (
        ("order ", "invoice no. ", "serial: ", "ticket ", "ISBN "),
        ("%##-%##-####", "%##-##-####", "%## ### ####"),
    ),
    (
        ("", "", "the "),
        (
            "{Word} {Word}",
            "{Word} {Word}",
            "{Word} {Word} {Word}",
            "{Word} {Word} {Word} {Word} {Word} {Word}",
            "{WORD} {Word} {Word} {Word}, version %",
            "{WORD} {WORD}-{WORD} %.#",
            "{Word} {Street}",
            "{Given}",
            "{Street} {Word}",
            "{cue} {word}",
            "{cue} {word} {word} %#",
            "{Month} {Word}",
        ),
    ),
)

# Punctuation that may follow a filler word or a generated value.
_TRAILING_PUNCTUATION = ("",) * 14 + (
    ",",
    ",",
    ".",
    ".",
    ":",
    "!!",
    "?",
    ")",
    '"',
    " |",
    " -",
    "###",
    "***",
    "%%%",
    "&&&",
    "$$$",
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield lines that mix filler words with PII values and hard negatives, each with its PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        line, spans = _append_random_words(rng, ""), []
        for _ in range(rng.choice((1, 1, 2))):
            kind, prefixes, templates = (
                rng.choice(_POSITIVE_TEMPLATES)
                if rng.random() < 0.55
                else (None, *rng.choice(_NEGATIVE_TEMPLATES))
            )
            line += rng.choice(prefixes)
            value = _fill_template(rng, rng.choice(templates))
            spans += [Span(kind, len(line), len(line) + len(value))] if kind else []
            line = _append_random_words(
                rng, f"{line}{value}{rng.choice(_TRAILING_PUNCTUATION)} ", fewest=1
            )
        yield line[: spans[-1].end] if spans and rng.random() < 0.15 else line, spans


def _append_random_words(rng: random.Random, line: str, fewest: int = 0) -> str:
    for _ in range(rng.randint(fewest, 3)):
        template = (
            "{Word}"
            if line[-2:] in ("", ". ", "? ")
            else rng.choice(("{word}",) * 15 + ("{WORD}", "at"))
        )
        line += f"{_fill_template(rng, template)}{rng.choice(_TRAILING_PUNCTUATION)} "
    return line


def _fill_template(rng: random.Random, template: str) -> str:
    text = ""
    for name, character in re.findall(r"\{(\w+)\}|(.)", template):
        if name in ("check", "wrong"):
            checksum_offset = 0 if name == "check" else rng.randint(1, 9)
            text += str(
                (checksum_offset - luhn_sum(re.sub(r"\D", "", text) + "0")) % 10
            )
        elif name:
            word = _sample_word(rng, name.lower())
            text += (
                word.upper()
                if name.isupper()
                else word.capitalize() if name.istitle() else word
            )
        else:
            text += (
                str(rng.randint(character == "%", 9))
                if character in "#%"
                else character
            )
    return text


def _sample_word(rng: random.Random, category: str) -> str:
    match category:
        case "word" | "initial":
            return "".join(
                rng.choices(
                    string.ascii_lowercase,
                    k=rng.randint(4, 8) if category == "word" else 1,
                )
            )
        case "hex":
            return f"{rng.getrandbits(rng.choice((4, 12, 16, 16))):x}"
        case "byte":
            return str(rng.getrandbits(rng.choice((3, 8, 8))))
        case "year":
            return str(rng.randint(1930, 2025))
        case "day" | "two":
            return str(rng.randint(1, 28)).zfill(2 if category == "two" else 1)
        case "cue":
            return rng.choice(" ".join(CONTEXT_KEYWORDS.values()).split())
    return rng.choice(ENTITY_KEYWORDS[category].split())
