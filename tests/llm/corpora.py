"""Helpers for building small synthetic test corpora."""

import random
import re

from tastegrid.sources.workspace import summary_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key_id key_hash original row spans matches found score size taken kept kept_text n_words n_lines digest node blob "
    "secrets pos label piece line dropped_lines removed_spans docs results updated Component_Id a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "su", "té", "ra", "vo", "pi", "du", "ßa", "xe"),
):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def create_df(spark, rows, schema):
    """Create a three-partition DataFrame from tuples, which may omit trailing columns."""
    column_names = [field.split()[0] for field in re.split(r",\s", schema)]
    return summary_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def documents(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def edge_case_rows():
    """Return rows covering null and empty texts, null IDs, duplicate rows and IDs, and a very long text and word."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (None, generate_text("no id", 50)),
        (None, None),
        (9004, generate_text("twice", 50)),
        (9004, generate_text("twice", 50)),
        (9005, generate_text("first text", 50)),
        (9005, generate_text("second text", 50)),
        (9006, generate_text("long", 150_000)),
        (9007, "x" * 300_000),
        (9008, "😀 \x00 İ \u00a0 ５"),
    ]


def pairs(rows):
    """Return the (doc_id, text) pairs of Rows or tuples in a deterministic order."""
    return sorted(((row[0], row[1]) for row in rows), key=repr)
