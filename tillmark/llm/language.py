"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share the same hash functions and every slot
stores one bit per language, so a single probe returns a bitmask of all languages that contain an n-gram.
A language's score is the fraction of a text's n-grams that match its filter, corrected for the filter's false positive
rate.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from tillmark.errors import TillmarkError
from tillmark.llm.batches import (
    batch_udf,
    map_batches,
    offsets_to_parent_indices,
    iter_slices,
    make_struct_array,
)
from tillmark.llm.columns import nest_row, unnest_row, sanitize_utf8
from tillmark.sources.scratch import Scratch

UNDETERMINED_LANGUAGE = "und"
NGRAM_LENGTHS = (2, 3, 4)
MAX_LANGUAGES = 256
MIN_SCORE = 0.2

# One multiply-shift hash function per Bloom filter probe.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)
_NGRAM_HASH_BASE = 0x01000193
_SLOTS_PER_NGRAM = 10
_SPACE = ord(" ")
_MASK_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``planes[i // 8]`` stores the filter for ``languages[i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams_by_language: dict[str, np.ndarray]) -> "LanguageFilters":
        languages = tuple(sorted(ngrams_by_language))
        num_slots = (
            1
            << (
                _SLOTS_PER_NGRAM * max(map(len, ngrams_by_language.values()), default=1)
            ).bit_length()
        )
        planes = np.zeros(
            (len(languages) // 8 + bool(len(languages) % 8), num_slots), np.uint8
        )
        fill_ratios = np.zeros(len(languages))
        for idx, language in enumerate(languages):
            slots = np.unique(
                np.concatenate(_hash_to_slots(ngrams_by_language[language], num_slots))
            )
            planes[idx // 8, slots] |= 1 << idx % 8
            fill_ratios[idx] = len(slots) / num_slots
        return cls(languages, planes, fill_ratios ** len(_HASH_MULTIPLIERS))

    def hits(
        self, ngrams: np.ndarray, text_indices: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Count the n-grams in each text that match each language's filter."""
        slots = _hash_to_slots(ngrams, self.planes.shape[1])
        counts = []
        for idx, plane in enumerate(self.planes):
            width = min(8, len(self.languages) - 8 * idx)
            masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
            histogram = np.bincount(
                text_indices << width | masks, minlength=num_texts << width
            )
            counts.append(
                histogram.reshape(num_texts, -1) @ _MASK_BITS[: 1 << width, :width]
            )
        return np.hstack(counts)


def fit_language_filters(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_frequency: float = 1e-5,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Fit the language filters on the full text of every labelled row.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_frequency``
    and at least ``min_ratio`` times its highest frequency in any language. This stops quotations and label noise from
    saturating the filters as the corpus grows, and caps each filter at ``1 / min_frequency`` entries. With the defaults,
    the filters use at most 1 MB per eight languages. More than ``MAX_LANGUAGES`` distinct labels raise ``TillmarkError``.

    Rows with a null language or no letters are ignored. If no rows remain, the result contains no languages.
    """
    training_df = labelled_df.select(
        col(language).cast("string").alias("language"),
        sanitize_utf8(text).alias("text"),
    ).dropna()
    counts_df = map_batches(
        training_df, _count_ngrams, "language string, gram bigint, count bigint"
    )
    with Scratch(labelled_df.sparkSession, "languages") as scratch:
        counts_df = scratch.save(
            counts_df.groupBy("language", "gram").agg(F.sum("count").alias("count"))
        )
        totals = (
            counts_df.groupBy("language").agg(F.sum("count")).take(MAX_LANGUAGES + 1)
        )
        if len(totals) > MAX_LANGUAGES:
            raise TillmarkError(
                f"{language} has more than {MAX_LANGUAGES} distinct values"
            )
        if not totals:
            return LanguageFilters.of({})
        language_total = create_map(*(lit(value) for pair in totals for value in pair))[
            col("language")
        ]
        freq_df = counts_df.withColumn("share", col("count") / language_total).filter(
            col("share") >= min_frequency
        )
        freq_df = freq_df.withColumn(
            "greatest", F.max("share").over(Window.partitionBy("gram"))
        )
        selected_ngrams = (
            freq_df.filter(col("share") >= min_ratio * col("greatest"))
            .select("language", "gram")
            .toArrow()
        )
    return LanguageFilters.of(
        {
            label: ngrams.to_numpy().astype(np.uint32)
            for label, ngrams in _group_by_language(selected_ngrams)
        }
    )


def identify_language(
    documents: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and the estimated fraction of all n-grams matching it (``score``).

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the filters contain no
    languages. Ties go to the language that sorts first. Each row is classified independently, so duplicate rows get
    identical results.
    """
    predictions_df = nest_row(
        documents, guess=_predict_language(documents, filters, text)
    )
    return unnest_row(
        predictions_df, lang_pred=col("guess.language"), score=col("guess.score")
    )


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    text: str = "text",
    wanted: tuple[str, ...] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents whose predicted language is in ``wanted`` and whose score is at least ``min_score``.

    ``wanted`` defaults to all fitted languages. Texts with no letters are always dropped. If the filters contain no
    languages and ``wanted`` is None, all other texts are kept.
    """
    if not filters.languages and wanted is None:
        return documents.filter(sanitize_utf8(text).rlike(r"\p{L}"))
    predictions_df = nest_row(
        documents, guess=_predict_language(documents, filters, text)
    )
    allowed_languages = [
        label
        for label in (filters.languages if wanted is None else wanted)
        if label != UNDETERMINED_LANGUAGE
    ]
    return unnest_row(
        predictions_df.filter(
            col("guess.language").isin(allowed_languages)
            & (col("guess.score") >= min_score)
        )
    )


def _predict_language(
    documents: DataFrame, filters: LanguageFilters, text: str
) -> Column:
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)
    return batch_udf(
        partial(_predict_language_batch, broadcast_filters),
        "struct<language: string, score: double>",
    )(sanitize_utf8(text))


def _predict_language_batch(shared: Broadcast, texts: pa.Array) -> pa.Array | list:
    filters: LanguageFilters = shared.value
    if not filters.languages:
        return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
    hits, totals = 0, 0
    for ngrams, text_indices in _hash_ngrams(texts):
        hits += filters.hits(ngrams, text_indices, len(texts))
        totals += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    false_positive_rates = filters.false_positive_rates
    scores = (hits / np.maximum(totals, 1)[:, None] - false_positive_rates) / (
        1 - false_positive_rates
    )
    best_indices = np.where(totals > 0, scores.argmax(axis=1), len(filters.languages))
    labels = pa.array([*filters.languages, UNDETERMINED_LANGUAGE])
    return make_struct_array(
        language=labels.take(best_indices), score=scores.max(axis=1).clip(0, 1)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, texts in _group_by_language(batch):
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for rows in iter_slices(texts)
                for ngrams, _ in _hash_ngrams(texts[rows])
            ]
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            labels = pa.repeat(pa.scalar(language), len(unique_ngrams))
            totals = np.bincount(inverse_indices, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "language": labels,
                    "gram": unique_ngrams.astype(np.int64),
                    "count": totals,
                }
            )


def _group_by_language(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Array]]:
    """Group the values in the second column by the language in the first."""
    for language in table[0].unique():
        yield language.as_py(), table[1].filter(pc.equal(table[0], language))


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes and the index of the text that each comes from.

    Letters are lowercased, each text is padded with spaces, and runs of non-letters are collapsed to a single space.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    code_points = _letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    text_indices = offsets_to_parent_indices(offsets)[keep_mask]
    hashes = code_points
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15)) * _NGRAM_HASH_BASE + code_points[
            length - 1 :
        ]
        if length in NGRAM_LENGTHS:
            in_same_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
            yield hashes[in_same_text], text_indices[: len(hashes)][in_same_text]


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    return [
        (ngrams * multiplier) >> (33 - num_slots.bit_length())
        for multiplier in _HASH_MULTIPLIERS
    ]


@cache
def _letter_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.uint32,
    )
