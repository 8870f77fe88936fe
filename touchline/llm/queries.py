"""Queries that take ``(spark, data_dir)`` and run a corpus operator on its full input table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.literals import literal_list
from touchline.llm import recipe
from touchline.llm.chat import rotate_perspectives
from touchline.llm.embeddings import find_near_duplicate_vectors
from touchline.llm.html_text import render_pages
from touchline.llm.licenses import scan_licenses
from touchline.llm.mixing import WORD_COUNT, mix_sources
from touchline.llm.packing import pack_pieces
from touchline.llm.quality_model import score_documents, train_quality_model
from touchline.llm.quality_rules import BASE_RULES, evaluate_documents
from touchline.llm.simhash import near_duplicate_groups
from touchline.llm.surrogates import replace_entities
from touchline.llm.tokens import tokenize_and_chunk
from touchline.scratch import keep


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet on any file system that Spark can access."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogates."""
    return replace_entities(
        read_table(spark, data_dir, "documents"), recipe.surrogate_secret(spark)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation and its loss mask once per participant, with that participant as the assistant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained only on heuristic weak labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, recipe.tokenizer_file(), recipe.SEQUENCE_LENGTH, recipe.EOS_TOKEN_ID
    )
    with_checksums = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(with_checksums, recipe.SEQUENCE_LENGTH)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving the text layout."""
    return render_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture, with at most two epochs per source."""
    token_counts = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{recipe.DOMAIN_EXPR} AS domain",
        "lang",
        "source",
        f"{WORD_COUNT} AS n_tokens",
    )
    return mix_sources(
        keep(token_counts),
        recipe.MIXTURE,
        max_epochs=2,
        seed=recipe.MIXTURE_SEED,
        tokens="n_tokens",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
        "kept",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of plain-name matches for the four most common."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base_detections) AS BIGINT) AS n_base",
        "CAST(array_min(base_detections.start) AS BIGINT) AS first_word",
        "CAST(array_max(base_detections.start) AS BIGINT) AS last_word",
        "array_join(sort_array(array_distinct(base_detections.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "array_join(sort_array(array_distinct(detections.label)), ',') AS resolved_labels",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules and host-level results."""
    return evaluate_documents(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"arrays_overlap(failed_rules, array({literal_list(BASE_RULES)})) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        *("host", "host_documents", "host_failure_rate", "host_kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group among vectors with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )
