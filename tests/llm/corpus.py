"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÉCOLE école\xa0İ K 𝔘\x00\x85 \u2028x\x1cy",
    "a a a a",
    "x\n\nx\nx \n",
]


def make_df(spark, schema: str, rows):
    """Build a DataFrame from tuples, coalesced to at most three partitions. Missing trailing values are null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of pseudo-words and English stop words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudo_word = "".join(
            rng.choices(
                ["ta", "ren", "mo", "li", "sa", "dor", "ve", "ni", "pol", "ku"],
                k=rng.randint(2, 4),
            )
        )
        return (
            rng.choice("the of and to in is that for with".split())
            if rng.random() < 0.3
            else pseudo_word
        )

    sentences = [
        " ".join(generate_word() for _ in range(min(10, n_words - i))).capitalize()
        + "."
        for i in range(0, n_words, 10)
    ]
    return "".join(
        sentence + " \n"[index % 3 == 2] for index, sentence in enumerate(sentences)
    ).strip()


def table_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
