"""Jobs that run the corpus operators with production settings on a directory of tables.

Each job reads full tables and returns a compact report, with digests in place of texts and token ids, so that runs can
be compared. Call the operators directly to get the texts, spans and files.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caselake.functions.expressions import named_columns
from caselake.llm import packing, quality
from caselake.llm.corpus import repartition_small_input
from caselake.llm.decontamination import find_contamination
from caselake.llm.language_id import fit_language_model, identify_languages
from caselake.llm.line_dedup import drop_frequent_lines
from caselake.llm.simhash import group_near_duplicates
from caselake.llm.substring_dedup import remove_repeated_passages
from caselake.llm.token_store import read_token_store, write_token_store
from caselake.llm.tokenizing import SharedTokenizer
from caselake.llm.top_k import quantize, top_k
from caselake.llm.url_filter import RULE_SCHEMA, apply_url_rules
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_table
from caselake.storage.location import Location
from caselake.storage.scratch import materialize, scratch_folder

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
QUALITY_THRESHOLD = 0.3
NEIGHBOURS, QUERY_EVERY = 5, 50
FREQUENT_LINE_DOCUMENTS = 10
BENCHMARK_WINDOW = 10
PASSAGE_WINDOW = 13
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Predicates for each model's holdout set, which is excluded from training and used for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def token_store_report(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, read them back, and report each one's offset, length and CRC."""
    store_location = (
        Location(spark, store_dir) if store_dir else scratch_folder(spark, "tokens")
    )
    tokenizer = _tokenizer(spark, tokenizer_dir, STORE_TOKENIZER, STORE_END_ID)
    write_token_store(
        read_table(spark, tables_dir, "documents"), store_location, tokenizer
    )
    return read_token_store(store_location).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, tables_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a quality model without the labels of the 20% holdout set, then score every document."""
    docs = read_documents(spark, tables_dir)
    doc_stats = materialize(
        quality.with_statistics(docs).select("doc_id", "statistics"), "statistics"
    )
    scored = quality.score_statistics(
        doc_stats,
        quality.fit_quality_model(doc_stats, read_training_labels(spark, tables_dir)),
    )
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", prediction_expr
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by quantized inner product for every 50th embedding id, excluding itself."""
    vectors = quantize(read_table(spark, tables_dir, "embeddings"))
    return top_k(vectors.filter(f"vec_id % {QUERY_EVERY} = 0"), vectors, NEIGHBOURS)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule in ``URL_RULES`` that matches its URL. The default is to allow."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def frequent_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; report each document's line counts and remaining text digest."""
    cleaned = drop_frequent_lines(
        read_documents(spark, tables_dir), FREQUENT_LINE_DOCUMENTS
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's counts of contaminated words and matched benchmark items, using a 10-word window."""
    docs = read_documents(spark, tables_dir)
    benchmark = read_table(spark, tables_dir, "benchmark")
    matches = find_contamination(docs, benchmark, BENCHMARK_WINDOW)
    matches = matches.withColumn(
        "items", expr("sort_array(array_distinct(array_compact(spans.item_id)))")
    )
    summary_columns = named_columns(
        n_items="bigint(size(items))",
        items_sha256="sha2(array_join(items, ','), 256)",
        contaminated="n_hit > 0",
    )
    return matches.select("doc_id", "n_words", "n_hit", *summary_columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language classifier without the 25% holdout set, then predict every document's language."""
    docs = read_documents(spark, tables_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT ({LANGUAGE_HELD_OUT})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report each chunk's CRC and position."""
    return build_packing_plan(read_documents(spark, tables_dir), tokenizer_dir)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 13-grams found in an earlier document; report each document's word counts and remaining text digest."""
    cleaned = remove_repeated_passages(
        read_documents(spark, tables_dir), PASSAGE_WINDOW
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


JOBS = (
    token_store_report,
    simhash_groups,
    quality_scores,
    nearest_vectors,
    url_verdicts,
    frequent_line_report,
    contamination_report,
    document_languages,
    packed_pieces,
    repeated_passage_report,
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_input(read_table(spark, tables_dir, "documents"))


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the quality model's training labels, excluding the holdout set."""
    return read_table(spark, tables_dir, "labels").filter(f"NOT ({QUALITY_HELD_OUT})")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk ``docs`` and assign the chunks to sequences. Token ids are first replaced by a CRC to cut shuffle size."""
    tokenizer = _tokenizer(
        docs.sparkSession, tokenizer_dir, PACKING_TOKENIZER, PACKING_END_ID
    )
    chunks = packing.chunk_documents(docs, tokenizer, SEQUENCE_TOKENS)
    chunks = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "draw"
    )
    return packing.pack_chunks(
        chunks, SEQUENCE_TOKENS, packing.compute_num_groups(docs)
    )


def _tokenizer(
    spark: SparkSession, tokenizer_dir: str | None, filename: str, end_id: int
) -> SharedTokenizer:
    return SharedTokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename), end_id
    )
