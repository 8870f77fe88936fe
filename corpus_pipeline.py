"""Build packed training sequences from raw documents: filter, deduplicate, pseudonymise, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import recipe
from touchline.llm.mixing import mix_sources
from touchline.llm.packing import pack_pieces
from touchline.llm.quality_rules import drop_rejected
from touchline.llm.queries import read_table
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.surrogates import replace_entities
from touchline.llm.tokens import tokenize_and_chunk
from touchline.scratch import keep


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule and whose host is not rejected."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values, keeping all documents."""
    return replace_entities(docs, recipe.surrogate_secret(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens using the recipe's weights. A single epoch avoids reintroducing duplicates."""
    return mix_sources(
        docs,
        recipe.MIXTURE,
        share=0.8,
        max_epochs=1,
        seed=recipe.MIXTURE_SEED,
        annotate=False,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's token ids and position in a sequence."""
    chunks_df = tokenize_and_chunk(
        docs, recipe.tokenizer_file(), recipe.SEQUENCE_LENGTH, recipe.EOS_TOKEN_ID
    )
    checksummed_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
    return pack_pieces(checksummed_df, recipe.SEQUENCE_LENGTH).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_surrogates", pseudonymise),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
