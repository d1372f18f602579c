"""Synthetic test data: plain text and the edge cases that every operator must handle."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id long, text string"

# All strings are synthetic, including the malformed ones and those resembling special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "two words",
    "It's  they'RE 'll ''s 12,345.60\x1c\x1f\x85\u00a0\u2028 end  \n\n  ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul Straße e\u0301\u0327 \u1100\u1161\u11a8 Привет, мир! 日本語のテキスト",
    "emoji 👩\u200d👩\u200d👧 🎉🎉 and a nul \x00 and \U00016d67\U0001e5d0 new letters",
    "ab" * 3_000,
    "!?" * 1_500 + "'s" + " " * 700 + "tail",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "id",
    "lines",
    "kept",
    "score",
    "fingerprint",
    "group",
    "_part",
    "a.b",
]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def edge_case_rows() -> list[tuple]:
    """Return the edge cases plus a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(30_000, seed=0)]))
    return [
        *rows,
        rows[4],
        (4, "another text under the same id"),
        (None, "a text without an id"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
