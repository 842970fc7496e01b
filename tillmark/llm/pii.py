"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Strict patterns detect the unambiguous cases: emails, IP addresses, card numbers and international phone numbers.
High-recall patterns generate many more candidate spans, which may overlap. Boosted trees score each candidate on
format and context features, the margin is calibrated to a probability, and a per-kind threshold selects the spans to
redact. Python only extracts candidates; scoring runs in the JVM within each row, so the corpus is never shuffled.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    explode,
    expr,
    floor,
    lit,
)

from tillmark.errors import TillmarkError
from tillmark.llm.batches import batch_udf
from tillmark.llm.columns import nest_row, unnest_row, replace_spans, sanitize_utf8
from tillmark.llm.pii_candidates import (
    FEATURE_NAMES,
    KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
    extract_features,
)
from tillmark.llm.pii_examples import generate_examples
from tillmark.llm.trees import sample_training_rows, margin_to_sql
from tillmark.operators.frames import persisted

MAX_TRAINING_TEXTS = 50_000

# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2

_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, features: array<double>>>"
)
_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for the probability that ``span`` is PII, and the decision threshold for each kind."""

    probability_sql: str
    thresholds: dict[str, float]


def fit_span_model(
    labelled_df: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    num_trees: int = 20,
    max_depth: int = 6,
) -> SpanModel:
    """Fit a model on at most ``max_texts`` rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    The trees are trained on two thirds of the texts. The rest are held out for Platt scaling and threshold selection.
    Null spans are treated as empty. Raises ``TillmarkError`` unless both splits have positive and negative candidates.
    """
    sampled_df = sample_training_rows(
        labelled_df.select("text", col("spans").alias("truth")), max_texts
    )
    extracted_df = sampled_df.withColumn(
        "all",
        batch_udf(partial(_extract_candidates_batch, False), _CANDIDATES_SCHEMA)(
            sanitize_utf8("text")
        ),
    )
    label_sql = "exists(truth, known -> (known.kind, known.start, known.end) = (span.kind, span.start, span.end))"
    candidates_df = extracted_df.withColumn("span", explode("all")).select(
        "span",
        coalesce(expr(label_sql), lit(False)).cast("double").alias("label"),
        (crc32("text") % _HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    with persisted(candidates_df):
        if candidates_df.select("label", "held_out").distinct().count() < 4:
            raise TillmarkError(
                "the labelled texts need more personal data, and more spans that only look like it"
            )
        train_df = candidates_df.filter("NOT held_out").withColumn(
            "features", array_to_vector("span.features")
        )
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=3,
            seed=0,
        )
        margin_sql = margin_to_sql(
            classifier.fit(train_df),
            [f"span.features[{i}]" for i in range(len(FEATURE_NAMES))],
        )

        # Wrap the trees in a lambda so Spark interprets them; generated code would exceed the JVM method size limit.
        holdout_df = candidates_df.filter("held_out").selectExpr(
            "*", f"transform(array(span), span -> {margin_sql}) AS margin"
        )
        margins_df = holdout_df.withColumn("features", array_to_vector("margin"))
        calibrator = LogisticRegression(regParam=1e-3, maxIter=20).fit(margins_df)
        probability_template = f"1 / (1 + exp(-({calibrator.intercept}D + {calibrator.coefficients[0]}D * ({{}}))))"
        probability_pct = floor(100 * expr(probability_template.format("margin[0]")))
        histogram = (
            holdout_df.groupBy("span.kind", probability_pct, "label").count().collect()
        )
    return SpanModel(
        probability_template.format(margin_sql), _select_min_cost_thresholds(histogram)
    )


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on the built-in synthetic examples, cached per session."""
    return fit_span_model(generate_examples(spark))


def detect_pii(
    documents: DataFrame, text_column: str = "text", model: SpanModel | None = None
) -> DataFrame:
    """Add a ``spans`` array of (``kind``, ``start``, ``end``, ``probability``) structs, sorted by kind and start.

    Base pattern matches are always included, with probability 1. Null and empty texts have no spans. Each text is
    scored in full and independently, so duplicate rows get identical results.
    """
    return unnest_row(_with_spans(documents, text_column, model), spans=col("spans"))


def redact_pii(
    documents: DataFrame, text_column: str = "text", model: SpanModel | None = None
) -> DataFrame:
    """Return all documents, replacing each span found by :func:`detect_pii` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are unchanged.
    """
    replacements_sql = "transform(spans, span -> struct(span.start, span.end, concat('[', upper(span.kind), ']') AS replacement))"
    redacted = replace_spans(col("row")[text_column], expr(replacements_sql))
    return unnest_row(
        _with_spans(documents, text_column, model), **{text_column: redacted}
    )


def _with_spans(
    documents: DataFrame, text_column: str, model: SpanModel | None
) -> DataFrame:
    model = model or default_span_model(documents.sparkSession)
    nested_df = nest_row(
        documents,
        proposed=batch_udf(
            partial(_extract_candidates_batch, True), _CANDIDATES_SCHEMA
        )(sanitize_utf8(text_column)),
    )
    probability_sql = (
        f"if(span.features IS NULL, 1D, {model.probability_sql}) AS probability"
    )
    scored_spans = expr(
        f"transform(proposed, span -> struct(span.kind, span.start, span.end, {probability_sql}))"
    )
    return nested_df.select(
        "row", F.filter(scored_spans, partial(_meets_threshold, model)).alias("spans")
    )


def _meets_threshold(model: SpanModel, span: Column) -> Column:
    thresholds = create_map(
        *(lit(value) for pair in model.thresholds.items() for value in pair)
    )
    return span["probability"] >= thresholds[span["kind"]]


def _select_min_cost_thresholds(histogram: list) -> dict[str, float]:
    """Select the lowest-cost threshold for each kind, breaking ties by distance to the theoretical optimum."""
    costs = defaultdict(lambda: [0] * 100)
    for kind, probability_pct, label, count in histogram:
        for threshold in range(100):
            if (probability_pct >= threshold) != bool(label):
                costs[kind][threshold] += count * (FALSE_NEGATIVE_COST if label else 1)
    ranked_thresholds = sorted(
        range(1, 100),
        key=lambda threshold: abs(threshold - 100 / (1 + FALSE_NEGATIVE_COST)),
    )
    return {
        kind: min(ranked_thresholds, key=costs[kind].__getitem__) / 100
        for kind in KINDS
    }


def _extract_candidates_batch(with_base: bool, texts: pa.Array) -> list[list[tuple]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        _extract_candidates(text.as_py(), with_base) if has_match else []
        for text, has_match in zip(texts, prefilter_mask)
    ]


def _extract_candidates(text: str, with_base: bool) -> list[tuple]:
    base_spans = find_base_spans(text) if with_base else []
    candidate_spans = sorted(
        find_candidate_spans(text, base_spans), key=lambda span: KINDS.index(span[0])
    )
    return [(*span, None) for span in base_spans] + [
        (*span, extract_features(text, *span)) for span in candidate_spans
    ]
