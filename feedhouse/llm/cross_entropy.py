"""Score documents by cross-entropy difference between a target and a background model (Moore and Lewis, 2010).

Both are interpolated word n-gram models with the same order, smoothing and vocabulary (all words in the corpus).
The background model is trained on every document and the target model on a given subset. Counts are not pruned.

The models are as large as the corpus, so they are neither broadcast nor joined token by token. Documents are
hash-partitioned into blocks of bounded size. Each block counts its n-grams by 64-bit hash, fetches their global
totals through :mod:`feedhouse.llm.count_exchange`, and scores its own tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm import count_exchange
from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.hashing import mix64
from feedhouse.llm.workers import choose_num_groups, lengths_to_offsets, prepare_workers
from feedhouse.operators.joins import lookup_join
from feedhouse.session import stage

TOKENS_PER_BLOCK = 600_000
NGRAMS_PER_SHARD = 3_000_000

_END_OF_TEXT = np.uint64(1)
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, in_target boolean"


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased word hashes, with an end-of-text token after each text, and each token's text index."""
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = token_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    token_ids = words.indices.to_numpy()
    is_word = np.array(list(map(bool, vocabulary)), bool)[token_ids]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        token_ids[is_word]
    ]
    lengths = np.bincount(
        token_lists.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )
    return np.insert(hashes, np.cumsum(lengths), _END_OF_TEXT), np.repeat(
        np.arange(len(texts)), lengths + 1
    )


def _count_words(batches):
    for batch in batches:
        words, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


class _TokenBlock:
    """A block of tokenized documents. ``places[n]`` holds the ``ngrams`` index of the n-gram ending at each token."""

    def __init__(
        self, documents: pa.Table, target_keys: pa.ChunkedArray, order: int
    ) -> None:
        self.in_target = pc.is_in(
            documents["key"], target_keys.combine_chunks()
        ).to_numpy()
        token_hashes, self.owners = _hash_tokens(documents["text"].combine_chunks())
        self.lengths = np.bincount(self.owners)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        # The empty n-gram ends at every token, so its count is the corpus size.
        keys = [np.zeros_like(token_hashes), token_hashes]
        for n in range(2, order + 1):
            keys.append(
                mix64(self.of_context(keys[-1], _END_OF_TEXT) + np.uint64(n))
                ^ token_hashes
            )
        self.ngrams, ngram_indices = np.unique(
            np.concatenate(keys), return_inverse=True
        )
        self.places = ngram_indices.astype(np.int32).reshape(order + 1, -1)

    def of_context(self, values: np.ndarray, start_values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``start_values`` for the first token of each document."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.starts] = start_values
        return shifted

    def counts(self) -> np.ndarray:
        """Count each n-gram in the block's target documents and in all of its documents."""
        indices_by_model = (self.places[:, self.in_target[self.owners]], self.places)
        return np.stack(
            [
                np.bincount(indices.ravel(), minlength=len(self.ngrams))
                for indices in indices_by_model
            ],
            axis=1,
        )

    def elsewhere(self, totals: np.ndarray, n: int) -> np.ndarray:
        """Return leave-one-out n-gram counts per token and model, excluding the token's own document."""
        ngram_indices = self.places[n]
        _, inverse, in_doc_counts = np.unique(
            self.owners * len(self.ngrams) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts = totals[ngram_indices]
        counts[:, 0] -= in_doc_counts[inverse] * self.in_target[self.owners]
        counts[:, 1] -= in_doc_counts[inverse]
        return counts


@dataclass(frozen=True)
class _NgramModels:
    order: int
    smoothing: float
    vocabulary_size: int
    first_hop: count_exchange.ExchangeLayer

    def ask(
        self, block_id: pa.Scalar, documents: pa.Table, targets: pa.Table
    ) -> pa.Table:
        """Build a block's requests for the global totals of its n-grams."""
        block = _TokenBlock(documents, targets["key"], self.order)
        return self.first_hop.requests(block_id.as_py(), block.ngrams, block.counts())

    def score(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        """Compute each document's mean loss under both models from the responses to its block's requests."""
        block = _TokenBlock(documents, messages["key"], self.order)
        totals = count_exchange.decode_totals(messages)
        corpus_sizes = block.elsewhere(totals, 0)
        # Scale background counts to the target's size so that neither model benefits from having more training data.
        scale = (corpus_sizes[:, :1] + 1) / (corpus_sizes + 1)
        counts = block.elsewhere(totals, 1) * scale
        doc_counts = counts[block.starts + block.lengths - 1]
        probs = (counts + 1) / (corpus_sizes * scale + self.vocabulary_size)
        for n in range(2, self.order + 1):
            context_counts = block.of_context(counts, doc_counts)
            counts = block.elsewhere(totals, n) * scale
            probs = (counts + self.smoothing * probs) / (
                context_counts + self.smoothing
            )
        target_loss, background_loss = (
            np.add.reduceat(-np.log2(p), block.starts) / block.lengths for p in probs.T
        )
        losses = {
            "n_tokens": block.lengths,
            "target_loss": target_loss,
            "background_loss": background_loss,
        }
        return pa.table(
            {"doc_id": documents["doc_id"], **losses, "in_target": block.in_target}
        )


def _with_row_keys(texts: DataFrame) -> DataFrame:
    """Add a unique row ``key`` that is stable across task retries.

    Uses ``doc_id`` if it is unique and non-null. Otherwise, generates surrogate keys and stages them in shared storage.
    """
    if texts.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return texts.withColumn("key", F.col("doc_id"))
    return stage(texts.withColumn("key", F.monotonically_increasing_id()))


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    smoothing: float = 1000.0,
) -> DataFrame:
    """Score each row by its similarity to the documents whose ``doc_id`` is in ``target_ids``.

    Returns doc_id, n_tokens (words plus an end-of-text token), target_loss and background_loss in bits per token,
    in_target, and ``score`` (target_loss - background_loss, so lower is closer to the target). Unigrams use add-one
    smoothing, and each higher order is interpolated with the one below it using ``smoothing`` pseudocounts.

    Scoring is leave-one-out for both models, which avoids a bias toward the target's own documents. Duplicate
    rows are counted and scored separately. Null or empty text yields only the end-of-text token, a null id is
    never in the target, and an empty target gives a uniform target model. Blocks are partitioned by row key, so
    heavily duplicated texts or ids do not cause skew.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    spark = documents.sparkSession
    prepare_workers(spark)
    doc_id = F.col("doc_id").cast("bigint")
    texts = _with_row_keys(documents.select(doc_id, sanitize_text().alias("text")))
    word_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    corpus_stats = word_counts.agg(
        F.count_distinct("word"), F.zeroifnull(F.sum("count"))
    )
    vocabulary_size, num_tokens = stage(corpus_stats.toDF("words", "tokens")).first()

    num_blocks = choose_num_groups(spark, num_tokens, TOKENS_PER_BLOCK)
    first_layer, *next_layers = count_exchange.plan_exchange_layers(
        choose_num_groups(spark, order * num_tokens, NGRAMS_PER_SHARD)
    )
    models = _NgramModels(order, smoothing, vocabulary_size, first_layer)

    block_id = F.pmod(F.xxhash64("key"), F.lit(num_blocks)).cast("int").alias("block")
    target_rows = lookup_join(
        texts.select("doc_id", "key"),
        target_ids.select(doc_id).distinct(),
        ["doc_id"],
        "left_semi",
    )
    targets = stage(target_rows.select(block_id, "key"))
    # Both cogroups reuse the same shuffle of the texts, so Spark writes it only once.
    blocks = texts.select(block_id, "*").groupBy("block")
    with_targets = blocks.cogroup(targets.groupBy("block"))
    requests = with_targets.applyInArrow(
        lambda key, block, ids: models.ask(*key, block, ids),
        count_exchange.REQUEST_SCHEMA,
    )
    responses = count_exchange.build_responses(requests, next_layers).withColumnRenamed(
        "sender", "block"
    )
    messages = responses.unionByName(targets, allowMissingColumns=True).groupBy("block")
    scores = blocks.cogroup(messages).applyInArrow(
        lambda block, received: models.score(block, received), _SCORES_SCHEMA
    )
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))
