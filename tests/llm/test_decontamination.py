import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    text_of,
    words_of,
)
from tillmark.errors import TillmarkError
from tillmark.llm import queries
from tillmark.llm.decontamination import (
    BenchmarkWindowIndex,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tillmark.llm.words import TokenizedTexts

LONG = random_words("long", 30)
OTHER = random_words("other", 13)
UNNAMED = random_words("unnamed", 15)
BENCHMARK_ITEMS = [
    (2, text_of(LONG)),
    (10, text_of(LONG[10:])),
    (3, text_of(OTHER)),
    (3, text_of(OTHER)),
    (4, "Two WORDS"),
]
BENCHMARK_ITEMS += [(5, None), (6, "?!"), (None, text_of(UNNAMED))]
TEXTS = [
    text_of(random_words(1, 40), LONG, random_words(2, 5)),
    ", ".join(OTHER).title().replace("É", "é").replace("Ü", "ü"),
    text_of(OTHER[:12], random_words(3, 5)),
    text_of(OTHER, random_words(4, 247)),
    text_of(OTHER, random_words(4, 248)),
    "first two",
    "words, two-words two words",
    text_of(UNNAMED),
    text_of(random_words(5, 150_000), OTHER),
    *EDGE_CASE_TEXTS,
]


def brute_force_contamination(text, items):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    windows = {}
    for item_id, item_text in items:
        item_words = words_of(item_text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            windows.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    for width in set(map(len, windows)):
        for start in range(len(words) - width + 1):
            if matched_ids := windows.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                item_ids.update(str(matched_id) for matched_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return make_documents(spark, BENCHMARK_ITEMS).toDF("item_id", "text")


@pytest.mark.parametrize("limit", [1 << 20, 400])
def test_hits_match_brute_force_regardless_of_benchmark_split(spark, benchmark, limit):
    rows = find_contamination(
        make_documents(spark, TEXTS, 1), benchmark, max_broadcast_bytes=limit
    ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in rows
    }
    assert actual == {
        doc_id: brute_force_contamination(text, BENCHMARK_ITEMS)
        for doc_id, text in enumerate(TEXTS)
    }
    assert actual[0] == (75, 30, ["10", "2"], True)
    assert [actual[doc_id][3] for doc_id in (1, 2, 3, 4, 5)] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_split_benchmark_does_not_checkpoint_corpus(spark, benchmark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result_df = find_contamination(
        make_documents(spark, TEXTS, 1), benchmark, max_broadcast_bytes=400
    )
    assert result_df.count() == len(TEXTS)
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert 0 < bytes_written < sum(len(text or "") for text in TEXTS) / 20


def test_split_benchmark_handles_many_duplicates_without_broadcast_join(
    spark, benchmark, no_broadcast
):
    texts = [TEXTS[0]] * 300 + [None] * 100 + TEXTS[1:8]
    df = support.with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    result_df = find_contamination(df, benchmark, max_broadcast_bytes=400)
    actual = Counter(
        str((row.n_words, row.n_hit, row.item_ids, row.contaminated))
        for row in result_df.collect()
    )
    assert actual == Counter(
        str(brute_force_contamination(text, BENCHMARK_ITEMS)) for text in texts
    )
    assert support.preserves_conflicting_columns(result_df)


def test_hash_collisions_do_not_count_as_matches(monkeypatch):
    monkeypatch.setattr("tillmark.llm.hashing.mix", np.zeros_like)
    index = BenchmarkWindowIndex(pa.table({"item_id": ["1"], "text": ["red fox"]}), 13)
    assert index.occurrences(TokenizedTexts(pa.array(["a red hen", "a red fox"]))) == (
        [4],
        [2],
        [set(), {"1"}],
    )


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    df = make_documents(
        spark,
        [(0, f"É, {text_of(OTHER)}. End"), (1, "clean"), (1, "clean"), (None, None)],
    )
    assert sorted(drop_contaminated(df, benchmark).collect(), key=str) == [
        (1, "clean")
    ] * 2 + [(None, None)]
    assert dict(cut_contamination(df, benchmark).collect()) == {
        0: "É, . End",
        1: "clean",
        None: None,
    }


def test_handles_empty_input_and_conflicting_columns(spark, benchmark):
    df = support.with_conflicting_columns(
        make_documents(spark, TEXTS[:3])
    ).withColumnRenamed("doc_id", "N_HIT")
    assert find_contamination(df.limit(0), benchmark).isEmpty()
    assert [
        row.n_hit for row in find_contamination(df, benchmark.limit(0)).collect()
    ] == [0, 0, 0]
    for operator in (find_contamination, drop_contaminated, cut_contamination):
        assert support.preserves_conflicting_columns(
            operator(df, support.with_conflicting_columns(benchmark))
        )


def test_rejects_item_exceeding_broadcast_limit(spark, benchmark):
    with pytest.raises(TillmarkError, match="max_broadcast_bytes"):
        find_contamination(
            make_documents(spark, TEXTS[:1]), benchmark, max_broadcast_bytes=50
        )


def test_corpus_report_matches_brute_force_without_shuffle(spark, folder):
    items = queries.read_table(spark, folder, "benchmark").collect()
    report_df = queries.contamination(spark, folder)
    rows = collect_by_id(report_df)
    for doc_id, text, *_ in queries.read_table(spark, folder, "documents").collect():
        n_words, n_hit, item_ids, contaminated = brute_force_contamination(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert "Exchange" not in support.get_physical_plan(report_df)
