"""Tests for the jobs on the sample tables and for the pipeline on synthetic test cases."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from dosewatch.llm import jobs
from dosewatch.sources.folder import Folder
from tests.llm.corpus import generate_text, table, with_conflicting_columns, split_words
from tests.llm.test_packing import assert_packed
from tests.support import assert_same_rows, sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
COPYRIGHT_NOTICE = "All rights reserved."


def run_stages(
    spark, base_dir, texts: dict[int, str | None], labels: list[tuple]
) -> dict[str, list]:
    """Run the pipeline and return rows by stage, asserting all but the last preserve the schema."""
    rows = [
        (n, text, None, ["a", "b", None][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "toxic", "kept", "copies", "key"
    )
    source = Folder(spark, str(base_dir / "in"))
    target = Folder(spark, str(base_dir / "out"))
    source.write("documents", docs_df)
    source.write("labels", table(spark, LABELS_SCHEMA, labels))
    corpus_pipeline.run(spark, source.path, target.path)
    assert all(
        target[name].dtypes == docs_df.dtypes
        for name, _ in corpus_pipeline.CORPUS_STAGES[:-1]
    )
    return {name: target[name].collect() for name, _ in corpus_pipeline.CORPUS_STAGES}


def test_each_stage_changes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: generate_text(rng, rng.randrange(60, 200), 400) for n in range(300)}
    toxic_ids = set(range(0, 300, 7))
    texts |= {n: f"{texts[n]} nitwit" for n in toxic_ids}
    texts |= {n: f"{texts[n]}\n{COPYRIGHT_NOTICE}" for n in range(100, 140)}
    texts |= {
        300: texts[1],
        301: texts[1] + " more",
        302: COPYRIGHT_NOTICE,
        303: None,
        304: "",
    }
    texts[305] = generate_text(rng, 5000, 400)
    outputs = run_stages(
        spark, tmp_path, texts, [(n, 1, int(n in toxic_ids)) for n in range(200)]
    )
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in outputs.items()
    }
    assert texts.keys() - ids_by_stage["toxicity"] == toxic_ids
    assert ids_by_stage["toxicity"] - ids_by_stage["line_dedup"] == {302}
    assert [
        row.doc_id
        for row in outputs["line_dedup"]
        if COPYRIGHT_NOTICE in (row.text or "")
    ] == [100]
    assert all(
        row.n_chars == len(row.text) for row in outputs["line_dedup"] if row.text
    )
    assert ids_by_stage["line_dedup"] - ids_by_stage["near_dedup"] == {300, 301}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert max(Counter(row.doc_id for row in outputs["mixing"]).values()) == 2
    assert_packed(
        outputs["packing"], [(row.doc_id, row.text) for row in outputs["mixing"]], 2048
    )
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in outputs["packing"])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert not any(run_stages(spark, tmp_path, {}, []).values())


def test_line_dedup_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        documents_path = f"{sample_dir('sf0.01')}/documents.parquet"
        connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{documents_path}'")
        expected = connection.sql(jobs.DEDUPLICATED_LINES_SQL).fetchall()
    assert_same_rows(jobs.deduplicated_lines(spark, sample_dir("sf0.01")), expected)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    original = Folder(spark, sample_dir("sf0.01"))
    flipped = Folder(spark, str(tmp_path))
    scores = {
        row.doc_id: row for row in jobs.quality_scores(spark, original.path).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labels = original["labels"].collect()
    is_correct = [
        scores[n].predicted == quality for n, quality, _ in labels if scores[n].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    flipped.write("documents", original["documents"])
    flipped_labels = [
        (n, quality ^ scores[n].held_out, toxic) for n, quality, toxic in labels
    ]
    flipped.write("labels", table(spark, LABELS_SCHEMA, flipped_labels))
    assert_same_rows(jobs.quality_scores(spark, flipped.path), scores.values())
