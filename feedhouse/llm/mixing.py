"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's target. The queues are merged by
finish time and truncated at the budget, so every contiguous range of the mix follows the target proportions.

Both prefix sums use range partitioning, which spreads a skewed source across partitions, and they sort only
ids and sizes rather than full rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.documents import fetch_full_rows, identity, word_count
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.ranking import with_exclusive_prefix_sum
from feedhouse.session import stage, stage_with_metrics


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    Attributes:
        documents: The input documents.
        schedule: One row per document and epoch, with its word offset (``position``) and an ``is_taken`` flag.
    """

    documents: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words sampled) and source for each input row."""
        sampled_words = F.sum(
            F.when(F.col("is_taken"), F.col("size")).otherwise(0)
        ).alias("taken")
        report_df = self.schedule.groupBy(
            "row_no", "identity", "size", "source_size", "target"
        ).agg(sampled_words)
        return report_df.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "identity.source",
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents in mix order with their original columns, repeated as often as sampled."""
        sampled_df = self.schedule.filter("is_taken").select("identity", "position")
        return (
            fetch_full_rows(self.documents, sampled_df, may_repeat=True)
            .orderBy("position")
            .select("row.*")
        )


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, capped at ``max_epochs`` times its size.

    Budget that capped sources cannot use is redistributed. Each iteration runs one aggregation and caps another source.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - (capped_words or 0)) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_rate


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, given a table of ``source`` and ``weight``.

    Documents are sampled whole, at most ``max_epochs`` times. Each source ends within one document of its
    target, and the mix never exceeds its budget. The result is deterministic for the same rows and seed: ties are
    broken by hash, then by id.

    A null source is treated as a regular source. Null or empty texts and sources without a positive weight are
    never sampled. If a source has several weights, the largest is used. Rows with null or duplicate ids count as
    separate documents, empty input gives an empty mix, and other columns are ignored.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("a mix needs a volume of at least 0 and at least one epoch")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("queue")
    sizes_df = documents.select(
        source_key, identity("source"), word_count().alias("size")
    )
    staged_df, metrics = stage_with_metrics(
        sizes_df.withColumn("row_no", F.monotonically_increasing_id()),
        words=F.sum("size"),
    )
    budget = volume * (metrics["words"] or 0)
    epochs_df = staged_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    ).withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "identity"))
    sort_cols = ["epoch", "draw", "identity", "row_no"]
    queued_df = with_exclusive_prefix_sum(
        epochs_df, ["queue", *sort_cols], "size", "queued_before"
    )

    totals_df = queued_df.groupBy("queue").agg(
        F.sum(F.when(F.col("epoch") == 1, F.col("size"))).alias("source_size"),
        F.min("queued_before").alias("queue_start"),
    )
    max_weights_df = weights.groupBy(source_key).agg(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources_df = stage(
        totals_df.join(max_weights_df, "queue", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    queue_offset = F.col("queued_before") - F.col("queue_start")
    # Cut each queue off at its target, so no source gains more than one document from other sources' unused budget.
    finish_time = F.when(
        queue_offset < F.col("target"), (queue_offset + F.col("size")) / F.col("target")
    )
    finish_times_df = lookup_join(
        queued_df, allocate_source_targets(sources_df, budget, max_epochs), ["queue"]
    ).select(*sort_cols, "size", "source_size", "target", finish_time.alias("finish"))
    schedule_df = with_exclusive_prefix_sum(
        finish_times_df, [F.asc_nulls_last("finish"), *sort_cols], "size", "position"
    )
    is_taken = (
        F.col("finish").isNotNull()
        & (F.col("size") > 0)
        & (F.col("position") + F.col("size") <= budget)
    )
    return MixPlan(documents, schedule_df.withColumn("is_taken", is_taken))
