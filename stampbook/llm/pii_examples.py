"""Synthetic PII training examples for an unlabelled corpus, using its own words as context.

No value is real personal data. Every value is randomly generated from a template.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.corpus import bounded_sample, to_valid_utf8
from stampbook.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    TRIGGER_PATTERN,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from stampbook.storage import materialize_with_count

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Placeholders: # is a digit, ! a nonzero digit, % a hex digit, ^ an uppercase letter and * a word.
# Formats that are PII in any context.
_PII_TEMPLATES = {
    "email": (
        "*.*@*.example",
        "*.##@*#.*.test",
        "* [at] * [dot] org",
        "*(at)*.net",
        "* @ *.de",
    ),
    "ip": (
        "1##.!#.!.1##",
        "!#.1##.!#.!",
        "!#[.]1##[.]![.]!#",
        "2%%%:%%%::%%%%",
        "%%:" * 5 + "%%",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "!### #### #### ####",
        "!###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+! (###) ###-####",
        "(###) ###-####",
        "!##-###-####",
        "!##.###.####",
        "+!# ## #### ####",
        "+!##########",
        "0! ## ## ## ##",
        "0!## #######",
    ),
    "national_id": ("###-##-####",),
    "iban": ("^^## #### #### #### #### ##", "^^##^^^^##############"),
}
# Formats that are PII only next to a context keyword of their kind.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("!#########", "!##-####"),
    "national_id": ("#########",),
}
# Formats that are never PII.
_NON_PII_TEMPLATES = (
    "20##-0!-1#",
    "1#.0!.20##",
    "0!/1#/19##",
    "19##-20##",
    "1#:3#:4#",
    "!.##.###",
    "!###.##",
    "!#.######",
    "! ### ###",
    "!# !# !## !#",
    "!######",
    "!#######",
    "!########",
    "!#########",
    "1############",
    "978-#-###-#####-#",
    "0.################",
    "*@!.#.#",
    "^^## ^^^^ ^^^^ ^^^^",
)
# Formats that resemble PII but are negatives when next to a keyword such as "order".
_HARD_NEGATIVE_TEMPLATES = (
    "#" * 16,
    "#" * 14,
    "#" * 18,
    "!##-###-####",
    "!.#.#.#",
    "!###-####-####",
)

_CONTEXT_WORDS = 8


def generate_synthetic_examples(docs: DataFrame, count: int = 6000) -> DataFrame:
    """Generate about `count` short texts with their `spans`, from at most `count` documents.

    Half contain a PII value and half are negative examples. Corpus words that might themselves be
    PII are excluded. Null texts are treated as empty, and empty input gives no examples.
    """
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    sample, sample_size = materialize_with_count(
        bounded_sample(texts, count).distinct()
    )
    examples_per_text = count // max(sample_size, 1)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for seed, text in zip(batch["seed"].to_pylist(), batch["text"].to_pylist()):
                rng, words = random.Random(seed), text.split()
                examples += [
                    _generate_example(rng, words) for _ in range(examples_per_text)
                ]
            example_texts, spans = zip(*examples)
            yield pa.record_batch(
                {
                    "text": pa.array(example_texts),
                    "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                }
            )

    seeded = sample.select(F.xxhash64("doc_id", "text").alias("seed"), "text")
    return seeded.mapInArrow(generate_batches, ANNOTATED_SCHEMA)


def _generate_example(
    rng: random.Random, words: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    position = rng.randrange(len(words) + 1)
    before = _filter_non_pii_words(words[max(position - _CONTEXT_WORDS, 0) : position])
    after = _filter_non_pii_words(words[position : position + _CONTEXT_WORDS])
    kind, template, add_keyword = _choose_template(rng)
    value = _fill_template(
        rng, template, [word for word in before + after if word.isalpha()] or ["name"]
    )
    if add_keyword:
        before.append(
            rng.choice(CONTEXT_KEYWORDS[kind])
            + rng.choice(("", ":", " no.", " number is"))
        )
    prefix = " ".join([*before, ""])
    value = _with_check_digits(rng, kind, value)
    text = " ".join([prefix + value + rng.choice(("", "", ".", ",", "!")), *after])
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _choose_template(rng: random.Random) -> tuple[str | None, str, bool]:
    """Return a kind (None for non-PII), a template, and whether to prepend a context keyword."""
    random_value = rng.random()
    if random_value < 0.44:
        kind = rng.choice(
            [kind for kind, templates in _PII_TEMPLATES.items() for _ in templates]
        )
        return kind, rng.choice(_PII_TEMPLATES[kind]), rng.random() < 0.4
    if random_value < 0.5:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        return kind, rng.choice(_AMBIGUOUS_TEMPLATES[kind]), True
    if random_value < 0.62:
        return None, rng.choice(_HARD_NEGATIVE_TEMPLATES), True
    return None, rng.choice(_NON_PII_TEMPLATES), rng.random() < 0.2


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    choices = {
        "#": string.digits,
        "!": string.digits[1:],
        "%": string.hexdigits[:16],
        "^": string.ascii_uppercase,
        "*": words,
    }
    return "".join(rng.choice(choices.get(char, char)) for char in template)


def _with_check_digits(rng: random.Random, kind: str | None, value: str) -> str:
    """Set valid check digits on IBANs and only half of cards, as a mistyped number is still PII."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        variants = (value[:-1] + digit for digit in string.digits)
        return next(card for card in variants if passes_luhn(extract_digits(card)))
    return value


def _filter_non_pii_words(words: list[str]) -> list[str]:
    return [
        word
        for word in words
        if len(word) < 40 and not re.search(TRIGGER_PATTERN, word)
    ]
