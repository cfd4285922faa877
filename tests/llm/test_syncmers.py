"""Tests for closed-syncmer fingerprints and positional similarity."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pytest

from feedhouse.llm.hashing import GOLDEN_GAMMA, mix64
from feedhouse.llm.syncmers import Syncmers, decode_anchors, anchor_similarity
from feedhouse.session import create_literal_df
from tests.llm.corpora import generate_text, values

METHOD = Syncmers()


def reference_positions(text, k, s):
    def hash_smer(smer):
        return reduce(
            lambda acc, char: (acc * int(GOLDEN_GAMMA) + ord(char)) % 2**64, smer, 0
        )

    smer_hashes = mix64(
        np.array(
            [hash_smer(text[i : i + s]) for i in range(len(text) - s + 1)], np.uint64
        )
    ).tolist()
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(text) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def compute_similarities(spark, pairs):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    return [
        similarity
        for (similarity,) in pairs_df.select(
            anchor_similarity(*map(METHOD.fingerprint, pairs_df.columns))
        ).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(24, 4), (7, 6), (9, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [generate_text(1, 14_000), "漢😀" + generate_text(2, 30), "a" * 50]
    for text, anchors in zip(
        texts, values(spark, texts, decode_anchors(Syncmers(k, s).fingerprint()))
    ):
        positions = [anchor.position for anchor in anchors]
        assert positions == reference_positions(text, k, s)
        assert (
            max(current - previous for previous, current in pairwise(positions))
            <= k - s
        )
        assert len({anchor.hash for anchor in anchors}) == len(
            {text[start : start + k] for start in positions}
        )


def test_anchors_are_context_independent(spark):
    passage = generate_text("passage", 60)
    prefix = generate_text("before", 33)
    standalone_anchors, embedded_anchors = values(
        spark,
        [passage, prefix + passage + generate_text("after", 9)],
        decode_anchors(METHOD.fingerprint()),
    )
    assert {
        (position + len(prefix), anchor_hash)
        for position, anchor_hash in standalone_anchors
    } <= set(map(tuple, embedded_anchors))


def test_similarity_is_proportional_to_text_overlap(spark):
    prefix = generate_text(1, 600)
    suffix = generate_text(2, 200)
    unrelated = generate_text(3, 200)
    text = prefix + suffix
    pairs = [
        (text, prefix + unrelated),
        (text, suffix + prefix),
        (prefix, unrelated),
        ("a" * 99_999, "a" * 33_333),
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [0.75, 1, 0, 0.5], abs=0.03
    )


def test_misaligned_shared_anchors_do_not_match(spark):
    text = generate_text(1, 300)
    starts = reference_positions(text, METHOD.k, METHOD.s)[::10]
    reordered_text = "#".join(
        text[start : start + METHOD.k] for start in reversed(starts)
    )
    assert compute_similarities(spark, [(text, reordered_text)]) == [0]


def test_edited_text_is_similar_to_original_at_every_length(spark):
    texts = [generate_text(length, 40)[:length] for length in range(4, 140)]
    pairs = [
        (text, text[: len(text) - len(text) // 4].ljust(len(text), "#"))
        for text in texts
    ]
    similarities = compute_similarities(spark, pairs)
    assert min(similarities) > 0 and all(
        0.5 <= similarity < 0.85 for similarity in similarities[:80]
    )
    assert set(
        compute_similarities(spark, [(text, text.upper()) for text in texts])
    ) == {0}


def test_handles_null_empty_and_short_texts(spark, odd_documents, no_documents):
    pairs = [
        (None, ""),
        ("", "short"),
        ("short", "short"),
        ("short", "shirt"),
        ("a", "a\x00"),
    ]
    assert compute_similarities(spark, pairs) == [1, 0, 1, 0, 0]
    assert values(spark, [None, ""], METHOD.fingerprint()) == ["", ""]
    assert odd_documents.select(METHOD.fingerprint()).distinct().count() == 8
    assert no_documents.select(decode_anchors(METHOD.fingerprint())).collect() == []
    with pytest.raises(ValueError, match="larger"):
        Syncmers(k=4, s=4)
