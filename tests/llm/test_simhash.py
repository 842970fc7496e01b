import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    text_of,
)
from tillmark.llm import queries
from tillmark.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    simhash,
)


def plain_fingerprint(text):
    normalized = (text or "").translate(
        support.ASCII_LOWER | dict.fromkeys(range(9, 14), " ")
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def all_pairs_components(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = next_labels
    return dict(enumerate(labels.tolist()))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two Words",
        "a b c d",
        "a a a a a b",
        text_of(random_words(0, 20_000)),
    ]
    rows = collect_by_id(
        make_documents(spark, texts, 1).select("doc_id", simhash("text"))
    )
    assert [rows[doc_id][1] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "grid_bands", "slice_points"),
    [(3, 3, 1024), (3, 1, 16), (5, 2, 64)],
)
def test_components_match_all_pairs_reference(
    spark, no_broadcast, max_distance, grid_bands, slice_points
):
    rng = random.Random(1)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    values += [flip_bits(value, rng.randint(0, 6)) for value in values]
    values += [flip_bits(values[2], rng.randint(0, 6)) for _ in range(400)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 3))
    # These have the same popcount in every segment, so only the exact Hamming distance check separates them.
    values += [0x5555555555555555, 0x555555555555555A, 0xAAAAAAAAAAAAAAAA]
    rng.shuffle(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        enumerate(signed), "id bigint, fingerprint bigint"
    )
    groups_df = group_fingerprints(
        fingerprints_df, max_distance, grid_bands, slice_points
    )
    assert dict(
        groups_df.select("id", "component_id").collect()
    ) == all_pairs_components(values, max_distance)


def test_keeps_one_row_per_near_duplicate_group(spark, no_broadcast):
    words = random_words(1, 3000)
    original = text_of(words)
    edited = text_of(words[:-1], ["changed"])
    unrelated = text_of(random_words(2, 50))
    rows = [(7, edited), (5, original), (5, original), (None, original), (5, unrelated)]
    rows += [(None, "alone"), (8, None), (9, "")]
    groups = (
        find_near_duplicate_groups(make_documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, groups), key=str) == [(5, 5)] * 3 + [
        (7, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
    ]
    deduped_df = drop_near_duplicates(
        support.with_conflicting_columns(make_documents(spark, rows))
    )
    assert (
        support.get_physical_plan(deduped_df).count("Exchange hashpartitioning(key")
        == 2
    )
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        [rows[1], *rows[4:7]], key=str
    )
    assert support.preserves_conflicting_columns(deduped_df)


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_corpus_components_match_all_pairs_reference(spark, folder):
    texts = [
        row.text
        for row in queries.read_table(spark, folder, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    values = list(map(plain_fingerprint, texts))
    expected = [
        (doc_id, f"{values[doc_id]:016x}", root)
        for doc_id, root in all_pairs_components(values).items()
    ]
    assert sorted(queries.simhash_components(spark, folder).collect()) == expected


def test_identical_rows_are_partially_deduplicated_before_text_shuffle(
    spark, no_broadcast
):
    first, second, third = (text_of(random_words(seed, 60)) for seed in range(3))
    rows = (
        [(None, first)] * 400
        + [(7, second)] * 400
        + [(5, second), (9, third), (9, third)]
    )
    deduped_df = drop_near_duplicates(make_documents(spark, rows, 8))
    assert sorted(deduped_df.collect(), key=str) == [
        (5, second),
        (9, third),
        (None, first),
    ]
    assert re.search(
        r"WindowGroupLimit .*Partial", support.get_physical_plan(deduped_df)
    )
