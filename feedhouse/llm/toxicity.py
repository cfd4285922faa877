"""Toxicity scoring with a weighted clause grammar and an insult lexicon that can be learnt from labelled documents.

A weight w corresponds to an abuse probability of 1 - exp(-w), so the weights of independent clauses are
additive. Scoring processes full texts and needs no shuffle. Training counts words on the cluster over a bounded
sample, and only the final lexicon is collected to the driver.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.clause_grammar import Grammar, Role
from feedhouse.llm.documents import sanitize_text
from feedhouse.llm.workers import apply_arrow_udf
from feedhouse.session import stage, stage_with_metrics

TOXICITY_THRESHOLD = 0.7

# Tokens for each grammar role, in English, German, French and Spanish.
ROLE_WORDS = {
    Role.INTENSIFIER: "complete total utter absolute such very völlig totaler sale espèce maldito",
    Role.INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    Role.VIOLENCE: "kill murder hurt beat shoot stab strangle töten tuer matar",
    Role.TARGET: "you your you're yourself du dich dir tu toi te vous tú eres usted",
    Role.NEGATION: "not no never nobody isn't aren't wasn't don't won't nicht kein nie pas jamais nunca",
    Role.REPORT: "said says called wrote claimed quoted sagte nannte dit écrit dijo llamó",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", :",
    Role.CLAUSE_END: ". ! ? ; but aber mais pero",
}
# Built-in insults that need no training data. In isolation, each has a 50% probability of being abusive.
COMMON_INSULTS = "idiot moron imbecile stupid dumb loser jerk scum dummkopf trottel crétin abruti idiota estúpido"
COMMON_INSULT_PROBABILITY = 0.5
# Capped so that no single word reaches the threshold without a target, an intensifier or a second match.
MAX_TERM_PROBABILITY = 0.65

# Training compares two hypotheses: a word occurs in toxic documents at the base rate, or almost always (an insult).
INSULT_PURITY = 0.95
PRIOR_ODDS = 1e-4
STEM_LENGTHS = range(4, 9)

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[\"“”„«»,:.!?;\n]")
_NEUTRAL_ENTRY = (Role.WORD, 0.0)
_PHRASE_WORDS, _SKETCH_SIZE = 5, 4
_get_grammar = cache(Grammar)


def _probability_to_weight(probability: float) -> float:
    return -math.log1p(-min(probability, MAX_TERM_PROBABILITY))


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(f"{text}\n".lower().replace("’", "'"))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of insults and their abuse probabilities. ``stem*`` matches any longer word with that prefix."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            COMMON_INSULTS.split(), COMMON_INSULT_PROBABILITY
        )
    )

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_insults: int = 5_000,
    ) -> ToxicityModel:
        """Learn insults and their probabilities from the ``max_examples`` labelled documents with the smallest hashes.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are ignored, and conflicting labels
        resolve to toxic. Up to ``max_insults`` words and stems with the strongest evidence are added to the common
        insults. Without labels, the model contains only the common insults.
        """
        valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
        ordered_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        examples = documents.select("doc_id", "text").join(
            F.broadcast(ordered_labels.limit(max_examples)), "doc_id"
        )
        terms = _find_insult_terms(_deduplicate_examples(examples))
        top_terms = (
            terms.orderBy(F.desc("evidence"), F.desc("term"))
            .select("term", "chance")
            .take(max_insults)
        )
        return cls({**cls().insults, **_prune_overlapping_terms(top_terms)})

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text of any length contains an abusive clause, or 0 if it is null or empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = (
                sum(weight for _, weight in self._clauses(value))
                for value in texts.to_pylist()
            )
            return pa.array([1 - math.exp(-weight) for weight in weights], pa.float64())

        return apply_arrow_udf(score_batch, "double", sanitize_text(text))

    def matches(self, text: Column | str = "text") -> Column:
        """Explain a score by returning each ``clause`` that contains an insult or a threat, with its ``weight``."""
        match_type = pa.struct({"clause": pa.string(), "weight": pa.float64()})

        def match_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._clauses, texts.to_pylist()), pa.list_(match_type))

        return apply_arrow_udf(
            match_batch,
            "array<struct<clause string, weight double>>",
            sanitize_text(text),
        )

    def _clauses(self, text: str) -> list[tuple[str, float]]:
        tokens = _tokenize(text)
        words = set(tokens)
        matched_entries = {
            word: self._stems[stem]
            for word, stem in self._stemmed.findall("\n".join(["", *words]))
        }
        matched_entries |= {
            word: self._lexicon[word] for word in self._lexicon.keys() & words
        }
        if not any(
            role in (Role.INSULT, Role.VIOLENCE) for role, _ in matched_entries.values()
        ):
            return []
        clauses = _get_grammar().clauses(
            matched_entries.get(token, _NEUTRAL_ENTRY) for token in tokens
        )
        return [(" ".join(tokens[span]), weight) for span, weight in clauses]

    @cached_property
    def _lexicon(self) -> dict[str, tuple[Role, float]]:
        # Among the role words, only a target can produce a match, and only when it completes a threat.
        roles = {
            word: (role, _probability_to_weight(MAX_TERM_PROBABILITY))
            for role, words in ROLE_WORDS.items()
            for word in words.split()
        }
        insults = {
            term: (Role.INSULT, _probability_to_weight(probability))
            for term, probability in self.insults.items()
        }
        return {**insults, **roles, "\n": (Role.LINE_END, 0.0)}

    @cached_property
    def _stems(self) -> dict[str, tuple[Role, float]]:
        return {
            term[:-1]: entry
            for term, entry in self._lexicon.items()
            if term.endswith("*")
        }

    @cached_property
    def _stemmed(self) -> re.Pattern:
        """A regex that captures each line with a stem as a proper prefix, along with the longest such stem."""
        stem_pattern = (
            "|".join(map(re.escape, sorted(self._stems, key=len, reverse=True)))
            or "(?!)"
        )
        return re.compile(f"\n(({stem_pattern}).+)")


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(set(_tokenize(text))) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _compute_sketches(texts: pa.Array) -> pa.Array:
    def compute_bottom_k_sketch(words: list[bytes]) -> list[int]:
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(_PHRASE_WORDS, len(words))))),
        )
        return heapq.nsmallest(
            _SKETCH_SIZE, {xxhash.xxh64_intdigest(shingle) >> 1 for shingle in shingles}
        )

    return pa.array(
        [
            compute_bottom_k_sketch(text.lower().encode().split())
            for text in texts.to_pylist()
        ],
        pa.list_(pa.int64()),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples and return the rest with their distinct ``words``.

    An example is a near-duplicate if it shares a sampled shingle with one that has the same label and a smaller hash.
    Without this step, every rare word in a heavily duplicated toxic document would look like an insult.
    """
    tokenized_df = stage(
        examples.select(
            F.xxhash64("doc_id", "text").alias("example"),
            "toxic",
            apply_arrow_udf(_distinct_words, "array<string>", sanitize_text()).alias(
                "words"
            ),
            apply_arrow_udf(_compute_sketches, "array<bigint>", sanitize_text()).alias(
                "sketches"
            ),
        )
    )
    sketches = tokenized_df.select(
        "example", "toxic", F.explode("sketches").alias("sketch")
    )
    first_per_sketch = sketches.groupBy("toxic", "sketch").agg(
        F.min("example").alias("earliest")
    )
    duplicates = (
        sketches.join(first_per_sketch, ["toxic", "sketch"])
        .filter("example > earliest")
        .select("example")
    )
    return tokenized_df.join(
        stage(duplicates.distinct()), "example", "left_anti"
    ).dropDuplicates(["example"])


def _find_insult_terms(examples: DataFrame) -> DataFrame:
    """Return the observed common insults, plus words and stems with a posterior insult probability above 0.5."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    term = F.col("term")
    occurrences = examples.select("example", "toxic", F.explode("words").alias("term"))
    word_counts, totals = stage_with_metrics(
        occurrences.groupBy("term").agg(
            F.sum(toxic).alias("toxic"),
            F.sum(1 - toxic).alias("clean"),
            F.min("example").alias("first"),
            F.max("example").alias("last"),
        ),
        toxic=F.sum(toxic),
        clean=F.sum(clean),
    )
    prefixes = (
        F.when(
            F.length(term) > length, F.concat(F.left(term, F.lit(length)), F.lit("*"))
        )
        for length in STEM_LENGTHS
    )
    stem_counts = (
        word_counts.withColumn("term", F.explode(F.array_compact(F.array(*prefixes))))
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.count_if(toxic > 0).alias("forms"),
            (F.min("first") < F.max("last")).alias("is_shared"),
        )
        .filter("forms >= 3 AND is_shared")
    )
    base_rate = ((totals["toxic"] or 0) + 1) / (
        (totals["toxic"] or 0) + (totals["clean"] or 0) + 2
    )
    log_likelihood_ratio = toxic * math.log(
        INSULT_PURITY / base_rate
    ) + clean * math.log((1 - INSULT_PURITY) / (1 - base_rate))
    is_common = term.isin(COMMON_INSULTS.split())
    posterior = F.when(is_common, 1.0).otherwise(
        1 / (1 + F.exp(-log_likelihood_ratio) / PRIOR_ODDS)
    )
    purity = (toxic + 1) / (toxic + clean + 2)
    terms = word_counts.unionByName(stem_counts, allowMissingColumns=True).filter(
        is_common | (posterior > 0.5) & (purity > base_rate)
    )
    return terms.select(
        "term",
        log_likelihood_ratio.alias("evidence"),
        (posterior * purity).alias("chance"),
    )


def _prune_overlapping_terms(
    ranked_terms: Iterable[tuple[str, float]],
) -> dict[str, float]:
    """Drop terms covered by a higher-ranked, at least as probable stem, and stems of higher-ranked retained terms."""
    lexicon, overbroad_stems = {}, set()
    for term, probability in ranked_terms:
        stems = {
            f"{term[:length]}*"
            for length in STEM_LENGTHS
            if length < len(term.rstrip("*"))
        }
        if term not in overbroad_stems and all(
            lexicon.get(stem, 0) < probability for stem in stems
        ):
            lexicon[term] = probability
            overbroad_stems |= stems
    return lexicon


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Null texts, empty texts and duplicates are kept."""
    return documents.filter(model.score() < threshold)
