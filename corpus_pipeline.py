"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage is checkpointed before the next
reads it, so losing an executor only recomputes part of one stage. Every stage except the last preserves its input
columns, including extra ones, and all stages accept an empty DataFrame. See the operators for other edge cases.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillmark.llm import decontamination, language, packing, pii, simhash
from tillmark.llm.queries import read_table
from tillmark.session import session_builder
from tillmark.sources.scratch import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain a letter and match a language learned from the labelled documents.

    Null and empty texts are dropped. Unlabelled documents are classified the same way as labelled ones. If there are
    no labels, every document that contains a letter is kept.
    """
    return language.filter_by_language(docs, language.fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per group of exact duplicates, near duplicates and repeated rows."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Preserves all rows and nulls."""
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into chunks with checksums and sequence positions. Null and empty texts yield one token."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Of their results, only the last stays in ``spark.checkpoint.dir``."""
    return _run_stages(len(STAGES), spark, sf_dir, Scratch(spark, "corpus"))


def _run_stages(
    num_stages: int, spark: SparkSession, sf_dir: str, output_scratch: Scratch
) -> DataFrame:
    """Run the first ``num_stages`` stages, deleting each intermediate result as soon as the next is saved."""
    if num_stages == 0:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    with Scratch(spark, f"before-{name}") as input_scratch:
        return output_scratch.save(
            stage(
                spark, _run_stages(num_stages - 1, spark, sf_dir, input_scratch), sf_dir
            )
        )


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(session_builder("corpus-pipeline").getOrCreate(), input_folder).write.parquet(
        output_folder
    )
