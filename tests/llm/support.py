"""Synthetic texts and helpers for the corpus operator tests."""

import random
import re
import string

from pyspark.sql.functions import lit

from tillmark.operators.frames import from_records

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty, blank, letterless, one-word and non-Latin texts, and one with control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "12 + 30 = 42!",
    "Word",
    "Ünïcödé 日本語のテキスト 🙂 Ελληνικά",
    "a\x00b\x1fc d e",
]

# Names the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "found",
    "blocks",
    "guess",
    "proposed",
    "rest",
    "copy",
    "block",
    "words",
    "shard",
    "odd.name",
)


def random_words(seed, count):
    """Return a list of ``count`` random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopéü", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def text_of(*parts):
    return " ".join(word for part in parts for word in part)


def make_documents(spark, texts, num_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text`` from texts or ``(doc_id, text)`` pairs."""
    pairs = (
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    )
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in pairs)
    return from_records(spark, records, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(df):
    """Return whether ``df`` is non-empty and the columns added by :func:`with_conflicting_columns` are unchanged."""
    return {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def find_word_matches(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def words_of(text):
    return [match[0] for match in find_word_matches(text)]


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
