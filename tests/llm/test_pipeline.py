import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import support
from tests.llm.support import random_words, text_of
from tillmark.llm.tokens import default_tokenizer_file
from tillmark.operators.frames import from_records
from tillmark.sources.scratch import Scratch

ITEM = random_words("item", 20)
LONG = random_words("long", 30_000)

# The email address is synthetic test data.
TEXTS = [
    (0, text_of(LONG)),
    (1, text_of(LONG[:-1], ["edited"])),
    (2, text_of(random_words(2, 40), ITEM)),
    (3, text_of(random_words(3, 40), ["jo@example.com"])),
    (4, text_of(random_words(4, 40))),
    (4, text_of(random_words(4, 40))),
    (None, text_of(random_words(5, 40))),
    (6, None),
    (7, ""),
    (8, "1234 ..."),
]


@pytest.fixture
def corpus(spark, tmp_path):
    records = (
        {"doc_id": doc_id, "text": text, "lang": None if doc_id == 4 else "xx"}
        for doc_id, text in TEXTS
    )
    docs_df = from_records(
        spark,
        records,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    support.make_documents(spark, [text_of(ITEM)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return support.with_conflicting_columns(docs_df)


def test_each_stage_keeps_expected_documents_and_preserves_schema(
    spark, tmp_path, corpus
):
    docs_df, ids_by_stage = corpus, []
    with Scratch(spark, "test") as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = scratch.save(stage(spark, docs_df, str(tmp_path)))
            assert (
                docs_df.dtypes == corpus.dtypes
                and support.preserves_conflicting_columns(docs_df)
            )
            ids_by_stage.append(
                [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
            )
        assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    assert ids_by_stage == [
        [None, 0, 1, 2, 3, 4, 4],
        [None, 0, 2, 3, 4],
        [None, 0, 3, 4],
        [None, 0, 3, 4],
    ]


def test_packed_token_ids_decode_to_cleaned_documents(spark, tmp_path, corpus):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    expected = {
        doc_id: dict(TEXTS)[doc_id].replace("jo@example.com", "[EMAIL]")
        for doc_id in (None, 0, 3, 4)
    }
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path, corpus):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
