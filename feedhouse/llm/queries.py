"""Ready-to-run corpus jobs for a dataset directory. Each takes ``(spark, data_dir)`` and processes the full table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.byte_pairs import BytePairCodec, pack_ids
from feedhouse.llm.cross_entropy import cross_entropy_difference
from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.exact_copies import find_exact_duplicates
from feedhouse.llm.line_templates import drop_recurring_lines
from feedhouse.llm.mixing import MixPlan, plan_mix
from feedhouse.llm.simhash import near_duplicate_groups
from feedhouse.llm.token_counts import token_count
from feedhouse.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from feedhouse.operators.ranking import number_rows
from feedhouse.sources.datasets import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME, MIX_EPOCHS = 1.5, 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, cycling weights 5, 2, 1 over sources sorted by name, nulls last."""
    sources_df = number_rows(
        documents.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "place",
        start=0,
    )
    weight = F.get(
        F.lit(list(SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS)).cast("int")
    )
    return plan_mix(
        documents, sources_df.withColumn("weight", weight), MIX_VOLUME, MIX_EPOCHS
    )


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the third of ids whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the dataset's labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels_df)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded bytes."""
    codec = BytePairCodec.load(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode().alias("token_ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(pack_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        token_count(vocabulary_path(TOKENIZER_FILE, tokenizer_dir)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between documents labelled high quality and the full corpus."""
    high_quality_df = read_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality_df
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in an earlier document, and report which lines were removed."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents_df, min_documents=2, keep_first=True)


EXACT_DUPLICATES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
    )
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
    FROM normalised WINDOW same AS (PARTITION BY content)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the first document with the same whitespace-normalised text and the group size."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = train_toxicity_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
