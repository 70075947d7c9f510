"""Tests that partially failed tasks retry safely and executors don't need this package installed."""

from __future__ import annotations

import random
import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle

from dosewatch.llm import chosen_path, components, features, tokens, warc
from dosewatch.llm.line_dedup import remove_repeated_lines
from dosewatch.llm.packing import pack_documents
from tests.llm.corpus import DOCS_SCHEMA, generate_text, table
from tests.support import assert_same_rows


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    return table(
        spark,
        DOCS_SCHEMA,
        [(n, f"menu {n % 3}\n{generate_text(rng, 40)}") for n in range(600)],
    )


@pytest.mark.parametrize("operator", [pack_documents, remove_repeated_lines])
def test_results_are_unchanged_after_scan_task_retries(docs, operator):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test.")

    assert_same_rows(
        operator(docs.mapInArrow(fail_once, docs.schema)), operator(docs).collect()
    )


def test_reader_ignores_partially_written_archives(spark, docs, tmp_path, monkeypatch):
    original_page_record = warc.page_record

    def fail_once_on_last_page(page, date):
        if (
            page["page_id"] == 599
            and (context := TaskContext.get())
            and context.attemptNumber() == 0
        ):
            raise OSError("This failure is made up for the test.")
        return original_page_record(page, date)

    monkeypatch.setattr(warc, "page_record", fail_once_on_last_page)
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    warc.write_archives(pages_df, str(tmp_path / "out"))
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    assert list(tmp_path.glob("out/*.open"))
    assert_same_rows(
        records_df.selectExpr("page_id", "string(payload)"), docs.collect()
    )


def test_task_code_unpickles_without_importing_package():
    kernels = [
        chosen_path._build_verified_forest,
        components._contract_to_stars,
        features.word_features,
    ]
    pickled = cloudpickle.dumps([*kernels, tokens.BatchEncoder, warc._write_file])
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); sys.exit('dosewatch' in sys.modules)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
