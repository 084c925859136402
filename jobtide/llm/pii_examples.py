"""Synthetic training data for the PII tagger, for use when no labelled data is available.

Synthetic PII in many formats, and hard negatives such as dates, prices and hashes, are inserted
into corpus excerpts. Standard-format PII already present in the excerpts is labelled too.
"""

import random
import string
from collections.abc import Sequence

from jobtide.llm.pii_patterns import KINDS, luhn_remainder, find_standard_spans
from jobtide.llm.tagger import EXAMPLE_LENGTH, Example, Span

# Placeholders: # is a digit, % a number up to 255, ^ an uppercase letter, & a hex digit, ~ a word.
_PII_FORMATS = {
    "ip": (
        *["%.%.%.%"] * 2,
        "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&",
        "&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "fe80::&&&&:&&&&:&&&&",
        "2001:&&&::&&&&:&",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^" + "#" * 20,
    ),
}
_MAILBOX_FORMATS = ("~", "~.~", "~_~", "~##", "~.##", "~+~", "^~.^~")
_DOMAIN_FORMATS = ("~.com", "~.org", "~.net", "~#.~.com", "~-~.de", "~.co.uk", "~.~")
# Plain and obfuscated variants of the at sign and dots in an email address.
_EMAIL_SEPARATORS = (
    *[("@", ".")] * 2,
    (" @ ", "."),
    (" at ", " dot "),
    (" AT ", " DOT "),
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", " (dot) "),
    ("(at)", "."),
    (" [at] ", "."),
)
_HARD_NEGATIVE_FORMATS = (
    *(
        "20##-##-##",
        "##/##/20##",
        "##.##.####",
        "19##-20##",
        "##:##:##",
        "20##-##-## ##:##",
    ),
    *(
        "#",
        "##",
        "####",
        "######",
        "##########",
        "#.#",
        "#.##.#",
        "v#.#.##",
        "#.######",
    ),
    *(
        "$#,###.##",
        "#,###,###",
        "### ### ###",
        "## ## ##",
        "(####)",
        "###-###",
        "+##",
        "-#.##",
    ),
    *(
        "978-#-###-#####-#",
        "^^-#####",
        "^^^ ####",
        "^^ ^^-^^ #.#",
        "&" * 12,
        '"' + "&" * 40 + '"',
    ),
    *(
        "@~",
        "~ at ~",
        "~ at ~. ^~",
        "at ~.com",
        "~ dot ~",
        "www.~.com",
        "https://~.org/~/###",
    ),
    *("~.~()", "[~]", "(~)", "~::~", "~_~"),
)
_LEFT_DELIMITERS = (*[" "] * 8, "\n", ": ", " (", ' "', " <", "=")
_RIGHT_DELIMITERS = (*[" "] * 8, "\n", ". ", ", ", ") ", '" ', "> ", "! ", "; ")


def generate_labelled_examples(
    excerpts: Sequence[str], count: int = 16_000, seed: int = 0
) -> list[Example]:
    """Generate `count` short examples, using `excerpts` as context or random words if empty."""
    generator = _ExampleGenerator(excerpts, seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, excerpts: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.excerpts = [Example(text, find_standard_spans(text)) for text in excerpts]
        corpus_words = (word for text in excerpts for word in text.lower().split())
        self.words = [
            w for w in corpus_words if w.isascii() and w.isalpha() and 2 < len(w) < 12
        ]

    def example(self) -> Example:
        text, spans = "", []
        for _ in range(self.random.choice((0, 1, 1, 1, 1, 2))):
            kind = self.random.choice((*KINDS, "email", "email", "phone", *[None] * 6))
            value = self.value(kind)
            if not text or len(text) + len(value) < EXAMPLE_LENGTH - 2:
                text = text or self.random.choice(_LEFT_DELIMITERS)
                spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
                text += value + self.random.choice(_RIGHT_DELIMITERS)
        context_length = max(0, EXAMPLE_LENGTH - len(text))
        prefix_length = (
            self.random.randint(0, context_length) if text else context_length
        )
        return _assemble_example(
            self.context(prefix_length),
            Example(text, spans),
            self.context(context_length - prefix_length),
        )

    def context(self, length: int) -> Example:
        if not self.excerpts or self.random.random() < 0.1:
            return Example(self.filled("^~ ~ ~, ~ ~ ~. " * 3)[:length], [])
        text, spans = self.random.choice(self.excerpts)
        offset = self.random.randint(0, max(0, len(text) - length))
        clipped_spans = [
            Span(kind, max(start - offset, 0), min(end - offset, length))
            for kind, start, end in spans
        ]
        return Example(
            text[offset : offset + length],
            [s for s in clipped_spans if s.start < s.end],
        )

    def value(self, kind: str | None) -> str:
        choice = self.random.choice
        if kind == "email":
            at, dot = choice(_EMAIL_SEPARATORS)
            return self.filled(
                choice(_MAILBOX_FORMATS)
                + at
                + choice(_DOMAIN_FORMATS).replace(".", dot)
            )
        value = self.filled(
            choice(_PII_FORMATS[kind] if kind else _HARD_NEGATIVE_FORMATS)
        )
        if kind == "card":
            digits = "".join(filter(str.isdigit, value))
            return value[:-1] + str(-luhn_remainder(digits[:-1] + "0") % 10)
        return value

    def filled(self, template: str) -> str:
        return "".join(map(self.drawn, template))

    def drawn(self, symbol: str) -> str:
        match symbol:
            case "#":
                return self.random.choice(string.digits)
            case "%":
                return str(self.random.randrange(self.random.choice((12, 256, 256))))
            case "^":
                return self.random.choice(string.ascii_uppercase)
            case "&":
                return self.random.choice("0123456789abcdef")
            case "~" if self.words and self.random.random() < 0.5:
                return self.random.choice(self.words)
            case "~":
                length = self.random.randint(2, 8)
                return "".join(self.random.choices(string.ascii_lowercase, k=length))
        return symbol


def _assemble_example(*parts: Example) -> Example:
    text, spans = "", []
    for part in parts:
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in part.spans
        ]
        text += part.text
    return Example(text, spans)
