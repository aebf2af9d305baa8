"""Exact and near copies, components and shards, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from comarca.llm import exact_dedup, sharding, simhash
from comarca.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, found string"
ODD = [
    (1, None, "a"), (2, "", "b"), (3, " ", "c"), (4, "Same Text", "d"), (5, "same text", "e"), (5, "same text", "e"),
    (5, "another", "f"), (None, "same TEXT", "g"), (6, "É", "h"), (7, "é", "i"), (8, "a b", None), (9, "x" * 300_000, "j"),
]


def roots(links):
    """Each node's smallest reachable node."""
    parent = {}

    def find(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {node: find(node) for node in list(parent)}


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda text: F.unhex(F.md5(F.substring(text, 1, 1)))])
def test_copies_are_grouped_by_bytes_even_when_hashes_collide(spark, hashed):
    found = exact_dedup.find_copies(spark.createDataFrame(ODD, SCHEMA), hashed=hashed).collect()
    groups = defaultdict(list)
    for key, text, _ in ODD:
        groups[fold(text)].append(key)
    expected = Counter()
    for text, keys in groups.items():
        keep = max((key for key in keys if key is not None), default=None)
        for at, key in enumerate(sorted(keys, key=lambda k: (k != keep, k or 0))):
            expected[key, keep, len(keys), not at, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == expected


def test_one_whole_row_stays_for_each_text(spark):
    kept = exact_dedup.drop_copies(spark.createDataFrame(ODD, SCHEMA))
    assert kept.columns == ["doc_id", "text", "found"]
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 5, 5, 6, 7, 8, 9]


def test_empty_tables_stay_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (exact_dedup.find_copies, exact_dedup.drop_copies, simhash.group_near_copies, simhash.drop_near_copies):
        assert job(empty).count() == 0
    assert sharding.place_rows(empty, "doc_id", 3).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (-5, 3), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    found = dict(map(tuple, connected_components(spark.createDataFrame([*links, (None, 1)], "x bigint, y bigint")).collect()))
    expected = roots(links)
    assert {n: r for n, r in found.items() if n != r} == {n: r for n, r in expected.items() if n != r}


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    if not words:
        return 0
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", None, "One", "one TWO", "a b c", "É\x0bb c\x1cd e", "the cat " * 50, " a\n\tb  c d e f "):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_links_are_those_of_all_pairs_also_in_crowded_buckets(spark):
    """Made-up fingerprints: scattered ones, chains, and a cluster that shares most of its keys."""
    rng = random.Random(11)
    marks = {rng.getrandbits(64) for _ in range(200)}
    for center in list(marks)[:30]:
        for _ in range(3):
            center ^= 1 << rng.randrange(64)
            center ^= 1 << rng.randrange(64) if rng.random() < 0.7 else 0
            marks.add(center)
    center = rng.getrandbits(64)
    marks |= {center ^ rng.getrandbits(9) << 50 for _ in range(300)}
    signed = [mark - (1 << 64) if mark >> 63 else mark for mark in marks]
    links = simhash.link_fingerprints(spark.createDataFrame([(m,) for m in signed], "mark bigint"))
    found = dict(map(tuple, connected_components(links).collect()))
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert {m: found.get(m, m) for m in signed} == {m: m for m in signed} | roots(pairs)


def test_near_copies_keep_one_document_per_group(spark):
    rng = random.Random(2)
    words = [f"word{number}" for number in range(400)]
    base = [rng.choice(words) for _ in range(3000)]
    near = [*base[:1500], "changed", *base[1501:]]
    rows = [(10, " ".join(base), "a"), (4, " ".join(near), "b"), (12, " ".join(near), "c"), (1, "other words here", "d"), (20, None, "e"), (21, "", "f")]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {row.doc_id: row for row in simhash.group_near_copies(documents).collect()}
    assert {key: row.component_id for key, row in found.items()} == {10: 4, 4: 4, 12: 4, 1: 1, 20: 20, 21: 20}
    assert all(int(found[key].fingerprint, 16) == slow_fingerprint(text) for key, text, _ in rows)
    assert sorted(row.doc_id for row in simhash.drop_near_copies(documents).collect()) == [1, 4, 20]


def test_shards_are_gapless_stable_and_even(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = rows.union(spark.createDataFrame([(None, "y")] * 900 + [(5, "x")] * 70_000, "doc_id bigint, text string"))
    placed = sharding.place_rows(rows, "doc_id", 40).collect()
    assert len(placed) == 76_900
    slots, shard_of = defaultdict(list), {}
    for row in placed:
        slots[row.shard].append(row.slot)
        assert shard_of.setdefault(row.doc_id, row.shard) == row.shard
        assert row.grown_shard in (row.shard, 40)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    sizes = Counter(shard_of.values())
    assert set(sizes) == set(range(40)) and max(sizes.values()) < 2 * min(sizes.values())
    moved = sum(row.grown_shard == 40 for row in placed if row.doc_id not in (None, 5))
    assert 0.3 < moved / (6000 / 41) < 2
