"""URL filtering with explicit allow and block rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. It is trained with MLlib and its
weights are embedded in the query plan as a literal, so classification uses only SQL functions, with no shuffle or join.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import let
from feedhouse.llm.documents import sanitize_text
from feedhouse.session import stage_with_metrics

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UTF32_BYTES = 4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column | str = "url") -> Column:
    """Extract the host between the first ``://`` and any ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    host = F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str = "url") -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def _ngram_hashes(url_part: Column, namespace: str) -> Column:
    """Hash character n-grams. Fixed-width UTF-32 allows constant-time slicing, so the cost is linear in URL length."""

    def hash_ngrams(encoded: Column, length: int) -> Column:
        last_start = F.greatest(F.length(encoded) - length * _UTF32_BYTES + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(_UTF32_BYTES))
        return F.transform(
            starts,
            lambda start: F.hash(
                F.lit(namespace), F.substring(encoded, start, length * _UTF32_BYTES)
            ),
        )

    padded_bytes = F.encode(F.concat(F.lit("^"), url_part, F.lit("$")), "UTF-32")
    return let(
        padded_bytes,
        lambda encoded: F.concat(
            *(hash_ngrams(encoded, length) for length in NGRAM_LENGTHS)
        ),
    )


def _url_ngram_hashes(url: Column | str) -> Column:
    return F.concat(
        _ngram_hashes(extract_host(url), "host"),
        _ngram_hashes(extract_path(url), "path"),
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket, over L2-normalised binary features."""

    intercept: float
    weights: Sequence[float] = field(repr=False)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 20_000,
        num_buckets: int = 1 << 14,
        reg_param: float = 1e-4,
    ) -> UrlModel:
        """Train on rows with a ``url`` and a boolean ``blocked``, using balanced class weights.

        Uses the ``max_examples`` distinct, non-null rows with the smallest hashes. With only one class, every URL
        gets the same score in favour of that class. With no rows, every URL scores 0.5.
        """
        valid_df = (
            labelled_df.select("url", F.col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample_df, class_counts = stage_with_metrics(
            valid_df.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples),
            blocked=F.count_if(F.col("label") == 1),
            allowed=F.count_if(F.col("label") == 0),
        )
        if not (class_counts["blocked"] and class_counts["allowed"]):
            return cls(
                math.log((class_counts["blocked"] + 1) / (class_counts["allowed"] + 1)),
                [0.0],
            )
        class_size = F.when(F.col("label") == 1, class_counts["blocked"]).otherwise(
            class_counts["allowed"]
        )
        examples = sample_df.select(
            "label",
            (1 / class_size).alias("weight"),
            _url_ngram_hashes("url").alias("ngrams"),
        )
        hashed_df = HashingTF(
            numFeatures=num_buckets, binary=True, inputCol="ngrams", outputCol="buckets"
        ).transform(examples)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        model = estimator.fit(
            Normalizer(inputCol="buckets", outputCol="features").transform(hashed_df)
        )
        return cls(model.intercept, model.coefficients.toArray().round(4).tolist())

    def block_chance(self, url: Column | str = "url") -> Column:
        """Return the predicted probability that a URL should be blocked."""
        weight_array = F.from_json(
            F.lit(json.dumps(list(self.weights))), "array<double>"
        )

        def compute_margin(buckets: Column) -> Column:
            total = let(
                weight_array,
                lambda weights: F.aggregate(
                    buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
                ),
            )
            return total / F.sqrt(F.size(buckets)) + self.intercept

        # Matches HashingTF's bucket assignment for integer terms.
        buckets = F.transform(
            _url_ngram_hashes(url),
            lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
        )
        return 1 / (1 + F.exp(-let(F.array_distinct(buckets), compute_margin)))


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null if none matches."""
    host, path = F.col("host"), F.col("path")
    longest_match = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule} neither allows nor blocks")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        longest_match = longest_match.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    return longest_match


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null and the URL is
    blocked when its probability exceeds ``threshold``. A null or malformed URL has an empty host and path, and falls
    back to the model. Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    rule = _longest_matching_rule(rules)
    model_verdict = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = pages.withColumns(
        {
            "host": extract_host(),
            "path": extract_path(),
            "block_chance": model.block_chance(),
        }
    )
    return scored_df.withColumns(
        {"rule": rule[0], "verdict": F.coalesce(rule[1], model_verdict)}
    )
