"""Tests for source mixing with weighted fair queueing."""

from collections import Counter, defaultdict

import pytest

from feedhouse.llm import queries
from feedhouse.llm.mixing import plan_mix
from feedhouse.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import read_input_rows, records, collect_sorted_tuples


def weights(spark, source_weights):
    return create_literal_df(
        spark, source_weights.items(), "source string, weight double"
    )


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def assert_standard_mix(report, rows):
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len((text or "").encode().split()))
    targets = redistributed_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    assert Counter((row["doc_id"], row["source"]) for row in report) == Counter(
        (row[0], row[2]) for row in rows
    )
    sampled_sizes = Counter()
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sum(sizes[row["source"]]),
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes.total() <= 1.5 * sum(map(sum, sizes.values()))
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(sizes[source])


def test_each_source_is_within_one_document_of_target(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(data_dir, "documents")
    ]
    assert_standard_mix(records(queries.source_mix(spark, data_dir)), rows)


def test_each_window_of_mix_has_target_proportions(spark, as_if_large):
    documents = create_corpus(
        spark,
        [
            (doc_id, generate_text(doc_id, 5), "hot" if doc_id % 3 else "rare")
            for doc_id in range(600)
        ],
    )
    mixed = (
        plan_mix(
            documents,
            weights(spark, {"hot": 1.0, "rare": 3.0}),
            volume=2 / 3,
            max_epochs=2,
        )
        .rows()
        .collect()
    )
    assert len(mixed) == 400
    for start in range(0, 400, 40):
        assert (
            abs(sum(row.source == "rare" for row in mixed[start : start + 40]) - 30)
            <= 1
        )
    first_epoch = [row.doc_id for row in mixed if row.source == "rare"][:200]
    assert sorted(first_epoch) == list(range(0, 600, 3)) != first_epoch


def test_mix_depends_on_seed_but_not_partitioning(spark, configure):
    documents = create_corpus(
        spark,
        [
            (doc_id, generate_text(doc_id, 1 + doc_id % 4), "abc"[doc_id % 3])
            for doc_id in range(90)
        ],
    )

    def collect_sample(df, seed):
        return collect_sorted_tuples(
            plan_mix(df, weights(spark, {"a": 1.0, "b": 2.0}), 0.4, seed=seed)
            .report()
            .filter("taken > 0")
        )

    baseline = collect_sample(documents, seed=1)
    assert {row[-1] for row in baseline} == {"a", "b"}
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sample(documents.repartition(7), seed=1)
        == baseline
        != collect_sample(documents, seed=2)
    )


def test_report_covers_all_edge_case_rows(odd_documents):
    mix = queries.plan_standard_mix(odd_documents)
    report = records(mix.report())
    assert_standard_mix(report, EDGE_CASE_ROWS)
    assert mix.rows().count() == sum(
        row["taken"] // row["size"] for row in report if row["size"]
    )


def test_samples_nothing_from_empty_corpus_or_empty_documents(spark, no_documents):
    assert queries.plan_standard_mix(no_documents).report().collect() == []
    assert collect_sorted_tuples(
        queries.plan_standard_mix(create_corpus(spark, [(1, "")])).report()
    ) == [(1, 0, 0, 0.0, 0, "web")]
