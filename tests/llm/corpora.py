"""Test texts and DataFrame builders. All data is synthetic."""

import random

from feedhouse.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Text fragments that tokenizers often handle differently.
EDGE_CASE_FRAGMENTS = [
    *"aAsStdrevlm'' \n\t\r.,!19<|>_",
    "'s",
    "'re",
    "'ll",
    "  ",
    "the",
    " the",
    "ing",
    "é",
    "ß",
    "漢",
    "。",
    "😀",
    "٣",
    "²",
    "\xa0",
    "\x85",
    "\x1c",
    "\x0b",
    "\x00",
    "\u2028",
    "\u3000",
    "\u0301",
    "<|endoftext|>",
    "<|endof",
]


def generate_text(seed, num_words, vocabulary=3000):
    """Generate a text of random lowercase words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(chr(97 + word_id // 26**pos % 26) for pos in range(3)) + "o"
        for word_id in word_ids
    )


def generate_edge_case_texts(count, seed=0):
    """Generate texts by concatenating random edge-case fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(60)))
        for _ in range(count)
    ]


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n ", "web"),
    (4, "one", "books"),
    (5, generate_text("twice", 40), "web"),
    (5, generate_text("twice", 40), "web"),
    (5, generate_text("same id", 40), "books"),
    (None, generate_text("no id", 40), None),
    (None, generate_text("twice", 40), "web"),
    (-(2**63), "漢字 😀 Éclair\xa0x", ""),
    (2**63 - 1, generate_text("long", 70_000), "books"),
]


def create_corpus(spark, rows):
    """Create a multi-partition documents DataFrame from (id, text) or (id, text, source) tuples."""
    return create_literal_df(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def values(spark, texts, expression):
    """Evaluate a column expression over ``text`` for each input and return the results in input order."""
    rows = create_corpus(spark, enumerate(texts)).select("doc_id", expression).collect()
    return [value for _, value in sorted(rows)]
