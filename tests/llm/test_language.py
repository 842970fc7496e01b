import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import support
from tests.llm.support import collect_by_id, make_documents
from tillmark.errors import TillmarkError
from tillmark.llm import queries
from tillmark.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
    filter_by_language,
)
from tillmark.operators.frames import from_records

# Ten synthetic languages (too many for a one-byte bitmask), each with its own syllables.
SYLLABLES = {f"l{i}": support.random_words(i, 12) for i in range(9)} | {
    "kana": list("あいうえおかきくけこ")
}


def sample(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def make_labelled_df(spark, pairs):
    return from_records(
        spark,
        ({"lang": lang, "text": text} for lang, text in pairs),
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def filters(spark):
    pairs = [
        (language, sample(language, seed, 100))
        for language in SYLLABLES
        for seed in range(20)
    ]
    noisy_pairs = [
        ("l0", sample("l1", 0, 100)),
        (None, sample("l2", 0, 50)),
        ("l3", None),
        ("digits", "123"),
    ]
    return fit_language_filters(
        support.with_conflicting_columns(make_labelled_df(spark, pairs + noisy_pairs))
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    rows = identify_language(
        make_labelled_df(spark, ((lang, sample(lang, "new", 8)) for lang in SYLLABLES)),
        filters,
    ).collect()
    assert filters.languages == tuple(sorted(SYLLABLES))
    assert all(row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in rows)


def test_long_text_is_classified_without_truncation(spark, filters):
    text = f"{sample('l1', 1, 40_000)} {sample('l2', 1, 60_000)}"
    assert (
        identify_language(make_documents(spark, [text]), filters).first().lang_pred
        == "l2"
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = collect_by_id(
        identify_language(
            make_documents(spark, [*support.EDGE_CASE_TEXTS, "ж"], 1), filters
        )
    )
    assert [rows[doc_id][2:] for doc_id in range(4)] == [("und", 0.0)] * 4
    assert all(rows[doc_id].lang_pred in SYLLABLES for doc_id in range(4, 8))


def test_filter_keeps_known_languages_and_preserves_duplicates_and_columns(
    spark, filters
):
    known = sample("l4", 1, 20)
    other = sample("l5", 1, 20)
    unknown = "совсем другой язык здесь"
    df = make_documents(
        spark, [(0, known), (0, known), (1, other), (2, unknown), (3, None)]
    )
    assert sorted(row.doc_id for row in filter_by_language(df, filters).collect()) == [
        0,
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(df, filters, wanted=("l5",)).collect()
    ] == [1]
    assert support.preserves_conflicting_columns(
        identify_language(support.with_conflicting_columns(df), filters)
    )
    assert identify_language(df.limit(0), filters).isEmpty()


def test_reported_false_positive_rate_matches_measured_rate():
    ngrams, unseen_ngrams = np.random.default_rng(0).integers(
        1 << 32, size=(2, 50_000), dtype=np.uint32
    )
    filters = LanguageFilters.of({"large": ngrams, "small": ngrams[:100]})
    text_indices = np.zeros(len(ngrams), np.int64)
    assert filters.hits(ngrams, text_indices, 1)[0, 0] == len(ngrams)
    measured_rates = filters.hits(unseen_ngrams, text_indices, 1)[0] / len(ngrams)
    assert measured_rates == pytest.approx(filters.false_positive_rates, abs=0.004)


def test_ties_resolve_to_first_language_and_no_labels_yield_undetermined(spark):
    tied_df = make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    assert (
        identify_language(tied_df, fit_language_filters(tied_df)).first().lang_pred
        == "a"
    )
    assert (
        identify_language(tied_df, fit_language_filters(tied_df.limit(0)))
        .first()
        .lang_pred
        == "und"
    )
    assert sorted(
        collect_by_id(
            filter_by_language(
                make_documents(spark, support.EDGE_CASE_TEXTS), LanguageFilters.of({})
            )
        )
    ) == [4, 5, 6]


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(TillmarkError, match="distinct values"):
        fit_language_filters(
            spark.range(300).select(col("id").alias("lang"), lit("text").alias("text"))
        )


def test_accuracy_on_held_out_documents(spark, folder):
    corpus_df = queries.read_table(spark, folder, "documents")
    predictions_df = queries.predicted_languages(spark, folder).join(
        corpus_df, "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert len(held_out) > 200
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
