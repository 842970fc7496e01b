from collections import defaultdict

from pyspark.sql.functions import lit

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    text_of,
)
from tillmark.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    phrase_signatures,
)
from tillmark.operators.frames import from_records


def compute_similarities(spark, pairs):
    df = from_records(spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


def test_substring_signatures_are_independent_of_offset(spark):
    substring = text_of(random_words("shared", 1500))
    size = len(substring.encode())
    prefixes = ["", "x", "zzzz ", text_of(random_words(1, 77))]
    texts = [prefix + substring + prefix[::-1] for prefix in prefixes]
    interior_phrases = defaultdict(set)
    for doc_id, level, start, signature in phrase_signatures(
        make_documents(spark, texts)
    ).collect():
        offset = start - len(prefixes[doc_id].encode())
        margin = 12 * 3**level
        if margin <= offset <= size - margin:
            interior_phrases[doc_id].add((level, offset, signature))
    assert (
        interior_phrases[0]
        == interior_phrases[1]
        == interior_phrases[2]
        == interior_phrases[3]
    )
    assert {level for level, _, _ in interior_phrases[0]} == {1, 2, 3, 4, 5}


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = text_of(random_words(0, 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "aa",
        "a" * 5000,
        "ab" * 5000,
        "ab" * 5001,
        "ba",
        long_text,
        long_text[:-1] + "!",
    ]
    texts += [text_of(random_words(i, i)) for i in range(1, 60)]
    single_partition = collect_by_id(
        fingerprint_documents(make_documents(spark, texts, 1))
    )
    multi_partition = collect_by_id(
        fingerprint_documents(
            make_documents(spark, list(enumerate(texts))[::-1] * 2, 7)
        )
    )
    assert single_partition == multi_partition
    assert single_partition[0].fingerprint == single_partition[1].fingerprint
    assert len({row.fingerprint for row in single_partition.values()}) == len(texts) - 1


def test_similarity_decreases_as_overlap_shrinks(spark):
    base_words = random_words(1, 1000)
    other_words = random_words(2, 1000)
    pairs = [
        (text_of(base_words), text_of(other_words[:split], base_words[split:]))
        for split in (0, 100, 500, 1000)
    ]
    identical, high_overlap, half_overlap, no_overlap = compute_similarities(
        spark, pairs
    )
    assert identical == 1 > high_overlap > 0.65 > half_overlap > 0.15 > no_overlap >= 0


def test_similarity_handles_edge_case_texts(spark):
    assert compute_similarities(spark, [(None, ""), ("", "text"), ("x", "x")]) == [
        1,
        0,
        1,
    ]
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(None).cast("string"), fingerprint(lit("x"))))
        .first()[0]
        is None
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    df = support.with_conflicting_columns(
        make_documents(spark, [(None, "text")])
    ).withColumn("fingerprint", lit(1))
    assert support.preserves_conflicting_columns(fingerprint_documents(df))
    assert fingerprint_documents(df).columns == df.columns
    assert fingerprint_documents(df.limit(0)).isEmpty()
    assert phrase_signatures(make_documents(spark, [None, ""])).isEmpty()
