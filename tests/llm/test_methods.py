"""The methods behind the corpus operators against plain calculations, on small made-up inputs."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from comarca.llm import exact_dedup, language, quality, sharding


@pytest.mark.parametrize("row", [2, 3, 64])
def test_word_languages_equal_a_sum_over_all_label_sequences(monkeypatch, row):
    """Also where a text goes on over several rows of words."""
    monkeypatch.setattr(language, "ROW", row)
    random = np.random.default_rng(3)
    weights = random.normal(size=(language.FEATURES, 3)).astype(np.float32)
    moves = random.normal(size=(3, 3))
    model = language.LanguageModel(("a", "b", "c"), weights, moves)
    texts = ["one two three four five six seven", "", "uno", "un deux, trois quatre", "eins zwei drei vier fünf sechs"]
    words, found = model.word_probabilities(texts)
    scores = words.scores(weights)
    for number in range(len(texts)):
        places = np.flatnonzero(words.text == number)
        expected = np.zeros((len(places), 3))
        for labels in product(range(3), repeat=len(places)):
            weight = np.exp(sum(scores[p, l] for p, l in zip(places, labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            expected[np.arange(len(places)), list(labels)] += weight
        if len(places):
            np.testing.assert_allclose(found[places], expected / expected.sum(axis=1, keepdims=True), rtol=1e-4)


def test_shards_equal_a_plain_jump_loop(spark):
    """Hashes are those of eight little-endian bytes, each seeded with the one before."""

    def hashed(value, seed):
        return xxhash.xxh64_intdigest((value % (1 << 64)).to_bytes(8, "little"), seed)

    def shard(key, shards):
        at, ahead = 0, 0
        while ahead < shards:
            at = ahead
            ahead = int((at + 1) / (((hashed(at, hashed(key, 42)) >> 11) + 1) / (1 << 53)))
        return at

    keys = [*range(-50, 400), 1 << 40, -(1 << 63)]
    rows = spark.createDataFrame([(key,) for key in keys], "key bigint")
    for shards in (1, 7, 24, 500):
        found = rows.select("key", sharding.jump_shard(F.col("key"), shards)).collect()
        assert dict(map(tuple, found)) == {key: shard(key, shards) for key in keys}


def test_estimation_recovers_how_often_each_voter_is_right():
    random = np.random.default_rng(8)
    truth = random.random(200_000) < 0.7
    right = np.array([[0.1, 0.25, 0.3, 0.05, 0.2], [0.9, 0.8, 0.95, 0.7, 0.85]])  # says good of poor and good texts
    says = random.random((len(truth), 5)) < right[truth.astype(int)]
    votes = np.where(says, quality.GOOD_VOTE, quality.POOR_VOTE)
    votes[random.random(votes.shape) < 0.2] = quality.ABSTAIN
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    good, found = quality.estimate(patterns, counts)
    assert np.abs(found - right).max() < 0.03
    assert abs(good @ counts / counts.sum() - 0.7) < 0.03


def test_other_columns_may_have_any_name_and_kind(spark):
    rows = spark.createDataFrame(
        [(1, "Bonjour", "x", 5, {"a": 1}), (2, "bonjour", "y", 6, {"b": 2}), (2, "bonjour", "y", 6, {"b": 2})],
        "doc_id bigint, text string, Lang_Pred string, _copies int, more map<string,int>",
    )
    kept = exact_dedup.drop_copies(rows).collect()
    assert [(row.doc_id, row["_copies"], row.more) for row in kept] == [(2, 6, {"b": 2})]
    named = language.identify_languages(rows, language.fit([], []))
    assert named.columns == ["doc_id", "text", "_copies", "more", "lang_pred", "score"]
    assert {row.lang_pred for row in named.collect()} == {"und"}
    placed = sharding.place_rows(rows.drop("more").withColumnRenamed("text", "Slot"), "doc_id", 3)
    assert placed.columns == ["doc_id", "Lang_Pred", "_copies", "shard", "slot", "grown_shard"]
    assert sorted(row["_copies"] for row in placed.collect()) == [5, 6, 6]
