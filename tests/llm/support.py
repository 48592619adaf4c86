"""Helpers for building small synthetic test corpora."""

import random

from tailrace.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "\n\nIt's 12,345.6 — naïve ÉCOLE; ΟΔΟΣ Привет!\r\n  next line 　中文 𝄞 é ́ \x00\x1f. ",
    "a <|endoftext|> b<|startoftext|>. İstanbul'll  'll x.y,z \n z\n\nZ \x85x",
]


def generate_text(n_words, seed=0, syllables="ka lo mi ne su ta ri po ve da"):
    """Generate random lowercase text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, rows, partitions=2):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's column names, plus one with a dotted name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def records(df, key=None):
    """Collect rows as a list of dicts, or as a dict of them indexed by the ``key`` column."""
    rows = df.toArrow().to_pylist()
    return rows if key is None else {row[key]: row for row in rows}
