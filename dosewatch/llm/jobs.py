"""Jobs that run each operator with its production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding, label), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role,
text). Where a job has an equivalent DuckDB query, the reference SQL is defined above the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.llm.chat_template import format_conversations, parse_conversations
from dosewatch.llm.chosen_path import ChosenPathConfig, cluster_near_duplicates
from dosewatch.llm.learned_partitions import build_index, find_nearest_neighbours
from dosewatch.llm.line_dedup import drop_lines, find_repeated_lines
from dosewatch.llm.mixing import plan_mix
from dosewatch.llm.multi_index import find_embedding_duplicates
from dosewatch.llm.packing import pack_documents
from dosewatch.llm.quality import fit_quality_model, score_quality
from dosewatch.llm.reply_trees import to_reply_chains, select_best_paths
from dosewatch.llm.toxicity import ClassifierChain, fit_chain, score_toxicity
from dosewatch.llm.warc import resolve_payload_metadata, read_archives, write_archives
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import create_unique_folder

# Harm categories derived from the labels, in prediction order.
HARM_CATEGORIES = {
    "spam": "1 - quality",
    "toxic": "toxic",
    "toxic_spam": "toxic * (1 - quality)",
}
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Source weights cycle through 5, 2, 1. The budget is 1.5x the corpus, at most 2 epochs per source.
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_repeats": 2}

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    return with_checksums(pack_documents(Folder(spark, data_dir)["documents"])).drop(
        "token_ids"
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add the CRC-32 of the token ids to each packed chunk."""
    packing_columns = ("doc_tokens", "sequence_id", "offset", "copy", "token_ids")
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", *packing_columns
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans used to compute the loss."""
    return _apply_chat_template(Folder(spark, data_dir)["conversations"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash the recovered turns and loss text."""
    turns_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parse_conversations(_apply_chat_template(conversations)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_sql}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def _apply_chat_template(conversations: DataFrame) -> DataFrame:
    turns = select_best_paths(to_reply_chains(conversations)).withColumnRenamed(
        "tree_id", "conv_id"
    )
    return format_conversations(turns, ["conv_id"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per harm category and whether it is flagged as toxic."""
    docs = Folder(spark, data_dir)["documents"]
    scores = score_toxicity(
        docs, fit_harm_chain(docs, Folder(spark, data_dir)["labels"])
    )
    probability_exprs = (
        f"{category} AS {category}_probability" for category in HARM_CATEGORIES
    )
    return scores.selectExpr(
        "doc_id", f"toxic >= {TOXICITY_THRESHOLD} AS toxic", *probability_exprs
    )


def fit_harm_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain over `HARM_CATEGORIES`."""
    label_exprs = (f"{label} AS {name}" for name, label in HARM_CATEGORIES.items())
    return fit_chain(
        docs, labels.selectExpr("doc_id", *label_exprs), list(HARM_CATEGORIES)
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth id, excluding itself."""
    embeddings = Folder(spark, data_dir)["embeddings"]
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return cluster_near_duplicates(
        Folder(spark, data_dir)["documents"], ChosenPathConfig(threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and cluster within its label, at a cosine threshold of 0.93."""
    return find_embedding_duplicates(
        Folder(spark, data_dir)["embeddings"], 0.93, within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(Folder(spark, data_dir)["documents"], **MIX_CONFIG)
    sampled_words_sql = "size * copies AS taken"
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words_sql, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout."""
    tables = Folder(spark, data_dir)
    docs = tables["documents"]
    model = fit_quality_model(docs, tables["labels"].filter(f"NOT {_IS_HELD_OUT}"))
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
verdicts AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS goes
    FROM keyed GROUP BY line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS kept_sha256
FROM keyed JOIN verdicts USING (line_key)
GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and the cleaned text's hash."""
    docs = Folder(spark, data_dir)["documents"]
    cleaned = drop_lines(
        docs, find_repeated_lines(docs, min_documents=10, keep_first=False)
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive all pages to `target` or a new shared folder, then read back their metadata."""
    target = target or create_unique_folder(spark, "archives").path
    write_archives(Folder(spark, data_dir)["pages"], target)
    return resolve_payload_metadata(read_archives(spark, target))


ALL = (
    toxicity_scores,
    quality_scores,
    deduplicated_lines,
    near_duplicate_documents,
    near_duplicate_embeddings,
    similar_embeddings,
    source_mix,
    packed_documents,
    formatted_conversations,
    archived_pages,
)
