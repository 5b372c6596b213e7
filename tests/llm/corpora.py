"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from itertools import accumulate

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}space \N{CYCLONE}\N{CYCLONE} 漢字 \x00 \x1c \x85",
    "line\nline\n\n \n \nline\r\nline",
    "x" * 50_000,
]

# Column names that the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row key x group count word spans score label fingerprint kept digest _salt".split()
)


def generate_prose(
    seed, n_words, syllables=("ta", "re", "mi", "lon", "sa", "ke", "dur", "vi")
):
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    rng = random.Random(str(syllables))
    lexicon = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(600)]
    rng = random.Random(seed)
    cum_weights = list(accumulate(1 / (rank + 5) for rank in range(len(lexicon))))
    parts, is_sentence_start = [], True
    for word in rng.choices(lexicon, cum_weights=cum_weights, k=n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 7, 7, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from texts (numbered from 0) or tuples of the leading columns."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def with_edge_case_rows(texts):
    """Return ``(doc_id, text)`` rows for ``texts``, followed by edge cases.

    These are ``EDGE_CASE_TEXTS``, a very long text, a duplicate row, a duplicate id and a null id.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose("long", 200_000)]))
    return [
        *rows,
        rows[0],
        (1, generate_prose("shared id", 40)),
        (None, generate_prose("no id", 40)),
    ]
