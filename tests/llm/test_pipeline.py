"""Test each corpus pipeline stage on the previous stage's output. The injected email addresses are synthetic."""

from itertools import pairwise

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN, make_df, generate_text
from tests.llm.test_packing import assert_valid_packing

SCHEMA = f"{DOCUMENTS_SCHEMA}, n_chars long"


def test_pipeline_applies_each_stage_and_packs_remaining_documents(
    spark, tmp_path, monkeypatch
):
    clean_texts = {
        number: f"{generate_text(number)} Write to jo{number}@x.example."
        for number in range(100)
    }
    texts = clean_texts | {
        100: clean_texts[0].upper(),
        101: None,
        102: "too short",
        103: "loop " * 500,
    }
    rows = [
        (n, text, ["en", "de", None][n % 3], f"src{n % 2}", len(text or ""))
        for n, text in texts.items()
    ]
    make_df(spark, SCHEMA, rows + rows[:5]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(
        prev_df.dtypes == next_df.dtypes for prev_df, next_df in pairwise(stage_inputs)
    )
    filtered, deduplicated, redacted, mixed = (
        sorted(df.collect(), key=lambda row: row.doc_id) for df in stage_inputs[1:]
    )
    assert [row.doc_id for row in filtered] == sorted([*range(101), *range(5)])
    assert [(row.doc_id, row.text) for row in deduplicated] == list(clean_texts.items())
    assert len(redacted) == 100 and all(
        row.text.startswith(generate_text(row.doc_id))
        and row.text != clean_texts[row.doc_id]
        for row in redacted
    )
    sampled_words, total_words = (
        sum(len(WORD_PATTERN.findall(row.text)) for row in docs)
        for docs in (mixed, redacted)
    )
    assert set(mixed) < set(redacted) and 0.77 < sampled_words / total_words < 0.83
    assert_valid_packing(pieces, [row.asDict() for row in mixed])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
