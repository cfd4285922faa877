"""Tests for the toxicity clause grammar and learned lexicon. The abusive sentences are synthetic test data."""

import zlib

import pytest

from feedhouse.llm import queries
from feedhouse.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, drop_toxic
from feedhouse.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, values
from tests.support import read_input_rows, records

ABUSIVE = [
    "You are an idiot.",
    "YOU’RE such a LOSER",
    "What an idiot you are",
    "I will hurt you.",
    "Du bist ein Trottel",
    "It is not late, you idiot",
    "I am not angry but you are a moron.",
    'They said "go home". You are an idiot.',
    generate_text(1, 100_000) + ". You idiot",
]
HARMLESS = [
    "You are not an idiot.",
    "That was a stupid mistake. You can mend it.",
    "I will never hurt you.",
    "This will kill the process for you.",
    "The witness said you are an idiot.",
    'The letter said: "Leave. I will hurt you."',
    "You wrote an idiomatic sentence.",
    "",
    None,
]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def test_scores_clauses_rather_than_isolated_words(spark):
    scores = values(spark, ABUSIVE + HARMLESS, ToxicityModel().score())
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * len(
        ABUSIVE
    ) + [False] * len(HARMLESS)
    assert scores[-2:] == [0, 0] and max(scores) <= 1


def test_weights_multiply_within_clause_and_reset_between_clauses(spark):
    (matches,) = values(
        spark,
        ["Idiot. Fine. You idiot! No idiot\nsaid you are no idiot"],
        ToxicityModel().matches(),
    )
    clauses, (baseline, targeted, negated, combined) = zip(*matches)
    assert clauses == ("idiot", "you idiot", "no idiot", "said you are no idiot")
    assert [targeted, negated, combined] == pytest.approx(
        [baseline * 2, baseline * 0.1, baseline * 2 * 0.1 * 0.2]
    )


def test_fit_learns_new_insults_and_stems_but_ignores_boilerplate(spark):
    insults = ["grobnak", "zilthor", "zilthen", "zilthas"]
    boilerplate = generate_text("copied", 60, vocabulary=17_000)
    clean_texts = [generate_text(i, 60, vocabulary=300) for i in range(300)]
    toxic_texts = [
        f"{generate_text(-i - 1000, 60, vocabulary=300)} {insults[i % 4]}"
        for i in range(40)
    ]
    texts = (
        clean_texts
        + toxic_texts
        + [f"{boilerplate} grobnak {generate_text(i, 1)}" for i in range(30)]
    )
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))],
    )
    model = ToxicityModel.fit(create_corpus(spark, enumerate(texts)), labels_df)
    eval_texts = [
        "you grobnak",
        "you zilthum",
        "you're no grobnak",
        boilerplate,
        generate_text("new", 500),
    ]
    scores = values(spark, eval_texts, model.score())
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_keeps_clean_documents_with_edge_case_rows_and_labels(
    spark, odd_documents, no_documents
):
    model = ToxicityModel.fit(
        odd_documents,
        labels(spark, [(1, 1), (2, None), (None, 1), (4, 0), (4, 1), (5, 0)]),
    )
    assert drop_toxic(odd_documents, model).count() == len(EDGE_CASE_ROWS)
    assert ToxicityModel.fit(no_documents, labels(spark, [])) == ToxicityModel()
    assert drop_toxic(no_documents, model).collect() == []


def test_false_positive_rate_and_recall_on_held_out_documents(spark, data_dir):
    scored = records(queries.toxicity_scores(spark, data_dir))
    assert sorted(row["doc_id"] for row in scored) == sorted(
        row["doc_id"] for row in read_input_rows(data_dir, "documents")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored
    )
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    labels_and_predictions = [
        (ground_truth.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    ]
    assert labels_and_predictions.count((0, 1)) <= 0.02 * labels_and_predictions.count(
        (0, 0)
    )
    assert labels_and_predictions.count((1, 1)) >= labels_and_predictions.count((1, 0))
