import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_words, text_of
from tillmark.llm import queries, tokens
from tillmark.llm.packing import (
    OpenSequences,
    Shards,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(chunks, window=1024):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def test_word_encoder_matches_tokenizer_ids(encode, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    encoder = tokens.WordEncoder(Path(tokens.default_tokenizer_file()).read_text())
    rng = random.Random(0)
    parts = [
        *"    \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aé×ж日🙂1.'\x00",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
    ]
    for _ in range(10):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)),
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
            map(encode, texts)
        )
    assert encoder.encode(pa.array([None, ""], pa.string())).to_pylist() == [b"", b""]


def test_other_tokenizer_type_falls_back_to_full_text_encoding(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS, café"
    ids = (
        chunk_documents(
            make_documents(spark, [text]), tokenizer_file=tokenizer_path, end_id=7
        )
        .first()
        .ids
    )
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 7]


@pytest.mark.parametrize("window", [1, 10, 64])
def test_open_sequences_selects_best_fit(window):
    sequences, free_space = OpenSequences(window), {}
    for length in random.Random(window).choices(range(1, window + 1), k=500):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        sequence_id, offset = sequences.place(length)
        assert free_space.get(sequence_id, window) == best_fit_space == window - offset
        free_space[sequence_id] = best_fit_space - length
    with pytest.raises(ValueError, match="doesn't fit"):
        sequences.place(window + 1)


def test_chunks_are_packed_longest_first_with_ties_broken_by_id(spark):
    lengths = enumerate([2, 5, 4, 7, 3, 5, 4])
    chunks_df = spark.createDataFrame(lengths, "doc_id long, length long").selectExpr(
        "*", "0 AS start"
    )
    packed_df = pack_chunks(
        support.with_conflicting_columns(chunks_df), Shards(1), window=10
    )
    positions = {
        row.doc_id: (row.sequence_id, row.offset) for row in packed_df.collect()
    }
    assert positions == {
        3: (0, 0),
        4: (0, 7),
        1: (1, 0),
        5: (1, 5),
        2: (2, 0),
        6: (2, 4),
        0: (2, 8),
    }
    assert support.preserves_conflicting_columns(packed_df)


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 1023,
                " a" * 1024,
                text_of(random_words(0, 60_000)),
            ]
        )
    ) | {None: "no id"}
    chunks_df = pack_documents(
        support.with_conflicting_columns(make_documents(spark, list(texts.items())))
    ).cache()
    sequences = support.collect_by_id(assemble_sequences(chunks_df, pad_id=9))
    restored = defaultdict(list)
    expected = {doc_id: [*encode(text), 0] for doc_id, text in texts.items()}
    for chunk in chunks_df.orderBy("start").collect():
        assert (chunk.start, chunk.doc_tokens) == (
            len(restored[chunk.doc_id]),
            len(expected[chunk.doc_id]),
        )
        assert chunk.length == min(1024, chunk.doc_tokens - chunk.start)
        restored[chunk.doc_id] += sequences[chunk.sequence_id].input_ids[
            chunk.offset :
        ][: chunk.length]
    assert restored == expected
    for sequence_id, length in assert_contiguous(chunks_df.collect()).items():
        assert sequences[sequence_id].input_ids[length:] == [9] * (1024 - length)
    chunks_df.unpersist()


def test_packing_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert sorted(
        row.offset
        for row in pack_documents(make_documents(spark, [(1, "a"), (1, "a")])).collect()
    ) == [0, 2]
    assert assemble_sequences(pack_documents(make_documents(spark, []))).isEmpty()


@pytest.mark.parametrize(
    ("hot_id", "hot_text"),
    [("NULL", "string(id)"), ("7", "string(id)"), ("7", "'same'")],
)
def test_skewed_id_is_distributed_across_shards(spark, monkeypatch, hot_id, hot_text):
    monkeypatch.setattr("tillmark.llm.packing.SHARD_DOCUMENTS", 100)
    columns = (
        f"if(id % 3 = 0, {hot_id}, id) AS page",
        f"if(id % 3 = 0, {hot_text}, string(id)) AS text",
    )
    chunks = pack_documents(
        spark.range(1000, 4000, numPartitions=20).selectExpr(*columns), "page"
    ).collect()
    assert_contiguous(chunks)
    assert len(chunks) == 3000
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 300


def test_shards_are_evenly_distributed_across_tasks(spark):
    packed_df = pack_chunks(
        spark.range(2000).selectExpr("id AS doc_id", "0 AS start", "5 AS length"),
        Shards(24),
    )
    shards = (
        packed_df.selectExpr("spark_partition_id() AS task", "sequence_id >> 32")
        .distinct()
        .collect()
    )
    assert Counter(shard.task for shard in shards) == dict.fromkeys(range(8), 3)


def test_packing_is_independent_of_partitioning_for_distinct_ids(spark, monkeypatch):
    monkeypatch.setattr("tillmark.llm.packing.SHARD_DOCUMENTS", 20)
    texts = [text_of(random_words(i, i)) for i in range(100)]
    single_partition, multi_partition = (
        sorted(pack_documents(make_documents(spark, texts, n)).collect())
        for n in (1, 5)
    )
    assert single_partition == multi_partition


def test_corpus_manifest_is_exact_and_densely_packed(
    spark, folder, encode, monkeypatch
):
    monkeypatch.setattr("tillmark.llm.packing.SHARD_DOCUMENTS", 400)
    token_ids = {
        row.doc_id: [*encode(row.text), 0]
        for row in queries.read_table(spark, folder, "documents").collect()
    }
    chunks = queries.packed_pieces(spark, folder).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    sequence_lengths = assert_contiguous(chunks)
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.97 * 1024 * len(sequence_lengths)
    )


def test_manifest_checksums_are_computed_after_packing(spark, folder):
    after_packing, _, before_packing = support.get_physical_plan(
        queries.packed_pieces(spark, folder)
    ).partition("MapInArrow")
    assert "crc32(" in after_packing and "crc32(" not in before_packing
    assert "Exchange" in before_packing
