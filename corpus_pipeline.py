"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including extra ones.
Null text is treated as empty, documents with a null ID are processed normally, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from caselake.llm import jobs, quality
from caselake.llm.decontamination import drop_contaminated
from caselake.llm.line_dedup import drop_frequent_lines
from caselake.llm.simhash import drop_near_duplicates
from caselake.sources.tables import read_table
from caselake.storage.scratch import materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document has a training label, keep them all."""
    labels = jobs.read_training_labels(spark, sf_dir)
    model = quality.fit_quality_model(
        quality.compute_labelled_statistics(docs, labels), labels
    )
    return quality.filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more rows and recompute ``n_chars``. All rows are kept, even if empty."""
    cleaned_df = drop_frequent_lines(
        docs, jobs.FREQUENT_LINE_DOCUMENTS, with_counts=False
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash group. Identical rows and empty texts are also deduplicated."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its position in a 2,048-token sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_frequent_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = jobs.read_documents(spark, sf_dir)
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir), "packed")
