"""Tests for dropping recurring line templates. All names and addresses in the test data are fictitious."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from feedhouse.llm import queries
from feedhouse.llm.line_templates import drop_recurring_lines
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import read_input_rows, get_physical_plan, collect_sorted_tuples


def count_matching_tokens(left_tokens, right_tokens):
    return sum(left == right for left, right in zip(left_tokens, right_tokens))


def consensus_groups(remaining, min_matches):
    def get_consensus_token(tokens):
        (token, count), *runner_up = Counter(tokens).most_common(2)
        return token if count > (runner_up[0][1] if runner_up else 1) else None

    while True:
        consensus = list(map(get_consensus_token, zip(*remaining)))
        if not (
            matched := {
                tokens
                for tokens in remaining
                if count_matching_tokens(tokens, consensus) >= min_matches[tokens]
            }
        ):
            return
        yield matched
        remaining = remaining - matched


def reference_dropped_lines(texts):
    def tokenize_and_mask(line):
        return tuple(
            "<*>" if re.search(r"\d|@|://", word, re.A) else word
            for word in re.findall(r"\S+", line, re.A)
        )

    tokenized_docs = [
        [tokenize_and_mask(line) for line in (text or "").split("\n")] for text in texts
    ]
    first_doc_index, leaves = {}, defaultdict(set)
    for doc_index, doc_lines in enumerate(tokenized_docs):
        for tokens in filter(None, doc_lines):
            first_doc_index.setdefault(tokens, doc_index)
            leaves[len(tokens), tokens[:2]].add(tokens)

    clusters = {tokens: {tokens} for tokens in first_doc_index}
    for (length, _), leaf in leaves.items():
        support, threshold = Counter(
            field for tokens in leaf for field in enumerate(tokens)
        ), math.ceil(length * 0.6)
        frequent_fields = {
            field
            for field, line_count in support.items()
            if line_count >= max(10, len(leaf) * 0.2)
        }
        min_matches = {
            tokens: (
                threshold
                if len(frequent_fields & {*enumerate(tokens)}) >= threshold
                else max(threshold, 5)
            )
            for tokens in leaf
        }
        similar_pairs = [
            pair
            for pair in combinations(leaf, 2)
            if count_matching_tokens(*pair) >= max(map(min_matches.get, pair))
        ]
        for similar_lines in [*similar_pairs, *consensus_groups(leaf, min_matches)]:
            merged = set().union(*map(clusters.get, similar_lines))
            clusters.update(dict.fromkeys(merged, merged))
    return [
        [
            i
            for i, tokens in enumerate(doc_lines)
            if tokens and min(map(first_doc_index.get, clusters[tokens])) < doc_index
        ]
        for doc_index, doc_lines in enumerate(tokenized_docs)
    ]


def generate_line_variants(seed, count, words, changes):
    """Yield variants of a synthetic line, each with ``changes`` random words replaced after the first two."""
    rng = random.Random(seed)
    base_words = generate_text(seed, words).split()
    for _ in range(count):
        positions = rng.sample(range(2, words), changes)
        yield " ".join(
            generate_text(rng.random(), 1) if i in positions else word
            for i, word in enumerate(base_words)
        )


def clean_texts(spark, texts, **options):
    return [
        row[1]
        for row in collect_sorted_tuples(
            drop_recurring_lines(create_corpus(spark, enumerate(texts)), **options)
        )
    ]


def test_drops_templates_with_variable_fields_and_keeps_other_lines(spark, at_any_size):
    fields = [("Monday", "Ann"), ("Friday", "Bob"), ("Monday", "Cy"), ("Sunday", "Di")]
    bodies = [
        f"{generate_text(i, 30)}\n\nPosted on {generate_text(-1 - i, 8)}"
        for i in range(len(fields))
    ]
    texts = [
        f"Posted on {day} by {name} in the local news section\n{body}\nPage  {i} of 9\nmail {name}@example.org"
        for i, ((day, name), body) in enumerate(zip(fields, bodies))
    ]
    assert clean_texts(spark, texts) == bodies


def test_template_requires_minimum_document_frequency(spark):
    texts = ["again\n" * 10 + "pair", "pair\nthrice", "thrice", "thrice\nthrice\nend"]
    assert clean_texts(spark, texts) == [texts[0], "pair", "", "end"]


def test_keep_first_preserves_first_occurrence(spark):
    assert clean_texts(spark, [generate_text(1, 60)] * 3, keep_first=True) == [
        generate_text(1, 60),
        "",
        "",
    ]


def test_line_shared_by_two_documents_is_kept_only_in_first(spark, tmp_path):
    texts = [f"{generate_text(i, 20)}\n{generate_text('shared', 60)}" for i in range(2)]
    create_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.strip_boilerplate(spark, str(tmp_path))
    assert collect_sorted_tuples(result, "doc_id", "text", "dropped_lines") == [
        (0, texts[0], []),
        (1, generate_text(1, 20), [1]),
    ]


def test_drops_all_line_variants_regardless_of_cluster_size(spark):
    texts = [
        line
        for count in (10, 50, 1000)
        for line in generate_line_variants(count, count, words=60, changes=3)
    ]
    assert clean_texts(spark, texts) == [""] * len(texts)


def test_iteratively_drops_variants_that_match_only_their_consensus(spark):
    lines = [
        *generate_line_variants("barely", 150, words=30, changes=11),
        *generate_line_variants("fewer", 40, words=30, changes=11),
    ]
    texts = [
        f"one leaf {line.split(' ', 2)[2]}"
        for line in [*lines, generate_text("unlike", 30)]
    ]
    assert clean_texts(spark, texts) == [""] * len(lines) + texts[-1:]


def test_clustering_near_similarity_threshold_matches_all_pairs_reference(spark):
    texts = list(generate_line_variants("barely", 300, words=15, changes=7))
    texts += [
        " ".join([*text.split()[:9], generate_text(i, 6)])
        for i, text in enumerate(texts[:60])
    ]
    expected = [
        "" if dropped else text
        for text, dropped in zip(texts, reference_dropped_lines(texts))
    ]
    assert 10 < expected.count("") < 140
    assert clean_texts(spark, texts, min_documents=2, keep_first=True) == expected


def test_drops_short_high_cardinality_template_but_keeps_coincidental_matches(spark):
    bylines = [
        f"Posted by {generate_text(i, 1)} on {generate_text(-1 - i, 1)}"
        for i in range(1000)
    ]
    content_lines = [
        "Posted by mistake last night",
        "we went home to eat",
        "we went out to play",
        "we went there to see",
    ]
    assert (
        clean_texts(spark, bylines + content_lines)
        == [""] * len(bylines) + content_lines
    )


def test_preserves_columns_of_edge_case_rows(odd_documents, no_documents):
    result = drop_recurring_lines(odd_documents, min_documents=2)
    assert result.columns == [*odd_documents.columns, "dropped_lines"]
    expected = [
        (
            doc_id,
            "" if text == generate_text("twice", 40) else text,
            0 if text is None else text.count("\n") + 1,
            "mine",
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(
        collect_sorted_tuples(result, "doc_id", "text", "n_lines", "identity")
    ) == Counter(expected)
    assert drop_recurring_lines(no_documents).collect() == []


def test_strip_boilerplate_matches_reference_on_full_dataset(spark, data_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    )
    expected = [
        (
            doc_id,
            text
            and "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in dropped
            ),
            dropped,
        )
        for (doc_id, text), dropped in zip(
            rows, reference_dropped_lines([text for _, text in rows])
        )
    ]
    result = queries.strip_boilerplate(spark, data_dir)
    assert collect_sorted_tuples(result, "doc_id", "text", "dropped_lines") == expected
    assert not re.search("Python|Arrow", get_physical_plan(result))
