"""Synthetic text helpers and edge-case documents for tests."""

import random
import re
import string

SYLLABLES = "ba de ki lo mu na po ri sa tu ve ñu çe öl".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` synthetic words. Texts from different seeds have no passages in common."""
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


LONG_TEXT = "\n".join(generate_text(("long", line), 40) for line in range(3_000))
REPEATED_TEXT = generate_text("repeated", 30)

CONFLICTING_COLUMNS = (
    "doc row score size count fingerprint label weight target lines runs start".split()
)
EDGE_CASE_SCHEMA = ", ".join(
    ["doc_id bigint, text string, lang string, source string, n_chars bigint"]
    + [f"{name} string" for name in CONFLICTING_COLUMNS]
)
EDGE_CASE_ROWS = [
    (doc_id, text, None, source, None, *CONFLICTING_COLUMNS)
    for doc_id, text, source in [
        (1, None, None),
        (2, "", "a"),
        (3, " \n\t\r\n", "a"),
        (4, LONG_TEXT, "b"),
        (5, REPEATED_TEXT, "a"),
        (5, REPEATED_TEXT, "a"),
        (6, generate_text("one of two", 20), None),
        (6, generate_text("two of two", 20), "b"),
        (None, generate_text("no id", 20), "b"),
        (-(2**63), "é\x00😀 İ x " + "z" * 5_000, ""),
    ]
]
EDGE_CASE_DOCUMENTS = list(dict.fromkeys(row[:2] for row in EDGE_CASE_ROWS))
