"""Operator configuration shared by the queries and the pipeline."""

import os

from pyspark.sql import SparkSession

from touchline.functions.literals import literal, literal_list
from touchline.llm.mixing import MixtureLevel

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.93

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

# The corpus has no domain column, so the domain is derived from the source. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
    "forums": ("src10", "src11", "src12"),
}
DOMAIN_EXPR = "CASE {} ELSE 'web' END".format(
    " ".join(
        f"WHEN source IN ({literal_list(sources)}) THEN {literal(name)}"
        for name, sources in DOMAIN_SOURCES.items()
    )
)
MIXTURE = (
    MixtureLevel(
        DOMAIN_EXPR,
        {"web": 0.4, "reference": 0.15, "books": 0.15, "news": 0.2, "forums": 0.1},
    ),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.05
    ),
    MixtureLevel("source"),
)
MIXTURE_SEED = 17

SECRET_SETTING = "spark.touchline.surrogates.secret"


def tokenizer_file() -> str:
    """Return the path of the tokenizer file used for packing, located in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_secret(spark: SparkSession) -> str:
    """Read the secret from the session config. The default is public, so set your own before releasing a corpus."""
    return spark.conf.get(SECRET_SETTING, "for trial runs only")
