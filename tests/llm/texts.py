"""Synthetic text generators and small document DataFrames covering edge cases."""

import random

from orderloom.runtime.workspace import create_small_df

SYLLABLES = "ka lo mi ren tu sha vo pel ni dra os qui".split()

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key digest salt node size count score n_tokens kept_text words _key _salt".split()
)


def generate_text(n_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "one"),
        (9005, generate_text(60_000, "long")),
        (9006, "x" * 200_000),
        (9007, generate_text(50, "twice")),
        (9007, generate_text(50, "twice")),
        (9008, generate_text(50, "first")),
        (9008, generate_text(50, "second")),
        (None, generate_text(50, "nameless")),
        (None, generate_text(50, "also nameless")),
        (None, None),
        (-5, "naïve 日本語 🙂 non\xa0breaking \x00 nul"),
    ]


def documents(spark, rows):
    """Build a three-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    rows = [(*row, *CONFLICTING_COLUMN_NAMES, "dotted") for row in rows]
    extra_ddl = ", ".join(
        f"`{name}` string" for name in (*CONFLICTING_COLUMN_NAMES, "a.b")
    )
    return create_small_df(
        spark, rows, f"doc_id bigint, text string, {extra_ddl}"
    ).repartition(3)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
