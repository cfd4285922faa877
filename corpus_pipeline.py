"""Build a tokenised training mix from raw documents: filter, remove exact and near duplicates, mix and encode.

Each stage consumes the output of the previous one. All but the last preserve the input schema, and handle
nulls, empty texts and duplicate rows as documented by the underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import queries
from feedhouse.llm.byte_pairs import BytePairCodec
from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.exact_copies import drop_exact_duplicates
from feedhouse.llm.simhash import drop_near_duplicates
from feedhouse.llm.toxicity import drop_toxic
from feedhouse.session import stage
from feedhouse.sources.datasets import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a grammar model trained on the dataset's labelled documents. Empty texts are kept."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into training order. Empty documents are excluded, and the rest appear at most twice."""
    return queries.plan_standard_mix(docs).rows()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count ``n_tokens`` and the decoding check ``round_trips``.

    Null text yields no token ids. All rows are kept, and existing columns with these names are overwritten.
    """
    codec = BytePairCodec.load(queries.vocabulary_path(queries.RANK_FILE))
    checks = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": codec.decode("token_ids") == sanitize_text().cast("binary"),
    }
    return docs.withColumn("token_ids", codec.encode()).withColumns(checks).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing intermediate results to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    for _, transform in intermediate_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)
