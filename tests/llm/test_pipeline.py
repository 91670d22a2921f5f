"""Stage-by-stage tests for the corpus pipeline. The email address used here is fictitious."""

import random
from collections import Counter

import corpus_pipeline
from martforge.llm.support.scratch import store
from tests.llm.support import generate_random_words, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_processes_previous_stage_output(
    spark, frame, tmp_path, library_tokenizer
):
    rng = random.Random(13)
    texts = {i: " ".join(generate_random_words(rng, 400)) for i in range(60)}
    texts[1] += " jo@example.com"
    texts |= {
        60: texts[0],
        61: texts[1] + " and more",
        62: None,
        63: "",
        64: "too short",
        65: "again and " * 80,
    }
    texts |= {
        66: "### | ".join(generate_random_words(rng, 200)).upper(),
        None: " ".join(generate_random_words(rng, 60_000)),
    }
    rows = [
        (i, text, None, rng.choice(["a", "b", None]), None)
        for i, text in [*texts.items(), (2, texts[2])]
    ]
    frame(LABELS_SCHEMA, *((i, int(i < 62), 0) for i in range(67))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        assert name == "token_ids" or docs_df.dtypes == input_df.dtypes
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["quality_rules"] == Counter([*range(62), 2, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(60), None])
    )
    texts[1] = texts[1].replace("jo@example.com", "[EMAIL]")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in results["personal_data"]
    )
    assert (
        max(id_counts["source_mix"].values()) == 2
        and id_counts["token_ids"] == id_counts["source_mix"]
    )
    assert all(
        library_tokenizer.decode(row.token_ids) == texts[row.doc_id]
        for row in results["token_ids"]
    )


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame(LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
