"""Differences between sources, against plain Python over small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from comarca.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, Term string, total string"


def plain_audit(rows, fewest, best):
    """The same result by counting everything in one place."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, language, source, *_ in rows:
        language, source = language or "", source or ""
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[language, source].update(terms)
        documents[language].update(set(terms))
        sources[language].add(source)
    found = set()
    for language, names in sources.items():
        terms = [term for term, number in documents[language].items() if number >= fewest]

        def shares(count):
            total = sum(count[term] for term in terms) + 5 * len(terms)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in terms}

        each = {name: shares(counts[language, name]) for name in names}
        average = shares(sum((counts[language, name] for name in names), Counter()))
        for name, own in each.items():
            pairs = [(-sum(abs(own[t] - each[other][t]) for t in terms), other.encode()) for other in names - {name}]
            leads = [(average[t] - own[t], t.encode()) for t in terms if own[t] > average[t] and counts[language, name][t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(leads)[:best])):
                found |= {(language, name, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("tile, held", [(128, 400_000), (2, 5)])
def test_differences_equal_those_of_plain_counting(spark, monkeypatch, tile, held):
    """Sources of skewed size, ties, NULLs, repeated rows and texts without any term."""
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "HELD", held)
    rng = random.Random(3)
    words = [*"ab Ab é É日 x0y the-of 12  ".split(" "), *(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(90))]
    rows = []
    for number in range(400):
        source = rng.choice(["s1"] * 5 + ["s2", "s3", "S4", "é", None])
        weights = [1 + (len(word) * (source == "s1") + at) % 7 for at, word in enumerate(words)]
        text = rng.choice([None, "", "12 !?"]) if number % 40 == 0 else " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))
        rows.append((number, text, rng.choice(["en", "en", "de", None]), source, "x", None))
    rows += [rows[7]] * 30 + [(900, "zz " * 30_000, "en", "s3", "x", "y"), (901, "few words", "fr", "s1", "x", "y"), (902, None, "fr", "s2", None, None)]
    found = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), fewest=12, best=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(rows, 12, 7))


def test_an_empty_table_has_no_differences(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_skyband_keeps_all_that_can_be_among_the_best(spark):
    """Terms with random counts: none that leads by any weighting may be dropped, most others are."""
    rng = random.Random(5)
    rows = [("en", "s", f"t{number:05}", rng.randint(1, 60), rng.randint(60, 5000)) for number in range(4000)]
    table = spark.createDataFrame(rows, "language string, source string, term string, count bigint, total bigint").coalesce(1)
    kept = {row.term for row in divergence.skyband(table, 5).collect()}
    for weight in (0.001, 0.01, 0.1, 1):
        best = sorted(rows, key=lambda row: (-(row[3] - weight * row[4]), row[2]))[:5]
        assert {row[2] for row in best} <= kept
    assert len(kept) < 1500
