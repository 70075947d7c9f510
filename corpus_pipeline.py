"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

DATA_DIR must contain `documents.parquet` and `labels.parquet`. Each stage writes its output to
Parquet, and the next stage reads it back. All stages except the last preserve the columns of
`documents`, including any extra ones. Every stage processes the full text of each document and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.llm import jobs
from dosewatch.llm.chosen_path import ChosenPathConfig, drop_near_duplicates
from dosewatch.llm.line_dedup import remove_repeated_lines
from dosewatch.llm.mixing import apply_mix, plan_mix
from dosewatch.llm.packing import pack_documents
from dosewatch.llm.toxicity import drop_toxic
from dosewatch.session import build_session, tune_shuffle_partitions
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import create_unique_folder, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the labels in `sf_dir`.

    Classification uses only the text. Documents with null or empty text are kept, and nothing is
    dropped if there are no labels.
    """
    classifier_chain = jobs.fit_harm_chain(docs, Folder(spark, sf_dir)["labels"])
    return drop_toxic(docs, classifier_chain, "toxic", jobs.TOXICITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, and drop documents that become blank.

    Each shared line is kept in the document with the smallest id (nulls first). Duplicate rows
    count separately and are cleaned identically. Texts that were already null or empty are kept.
    """
    cleaned = remove_repeated_lines(docs, min_documents=10, keep_first=True)
    return cleaned.withColumn("n_chars", F.expr("bigint(length(text))"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the first in each cluster.

    Near-duplicates have a similarity of at least 0.8 over five-word shingles. Rows with the same
    id are also deduplicated. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, ChosenPathConfig(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of words.

    Upsampled copies keep their original id, and null is treated as its own source. A seed breaks
    ties between documents of equal length. Documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, **jobs.MIX_CONFIG))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every copy of each document and pack the chunks into 2048-token sequences.

    Rows with a duplicate or null id are numbered by `copy`. Null text is treated as empty.
    """
    return jobs.with_checksums(pack_documents(docs))


CORPUS_STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return the output of the last one.

    Each stage writes a new table to `output_dir`, which defaults to a new shared folder.
    """
    output_folder = (
        Folder(spark, output_dir)
        if output_dir
        else create_unique_folder(spark, "corpus")
    )
    docs = Folder(spark, sf_dir)["documents"]
    for name, stage in CORPUS_STAGES:
        with scratch_scope():
            docs = output_folder.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with the tables documents and labels"
    )
    parser.add_argument("target", help="a folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(spark, Folder(spark, args.data_dir).size("documents"))
    run(spark, args.data_dir, args.target)


if __name__ == "__main__":
    main()
