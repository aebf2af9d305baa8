"""Repeated passages against a search through all windows, on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from comarca.llm import repeated_passages

SCHEMA = "doc_id bigint, text string, phrases string, Key string"


def kept_words(rows, window):
    """{key: [(words, removed, kept)]} by looking up every window of every document."""
    words = [(key, re.findall("[^\x20\x09-\x0d]+", text or "")) for key, text, *_ in rows]
    first = {}
    for key, line in words:
        for at in range(len(line) - window + 1) if key is not None else ():
            place = tuple(line[at : at + window])
            first[place] = min(key, first.get(place, key))
    found = []
    for key, line in words:
        gone = set()
        for at in range(len(line) - window + 1) if key is not None else ():
            if first[tuple(line[at : at + window])] < key:
                gone.update(range(at, at + window))
        found.append((key, len(line), len(gone), " ".join(word for at, word in enumerate(line) if at not in gone)))
    return found


@pytest.mark.parametrize("window, variety", [(13, 2000), (13, 2), (4, 30), (1, 40)])
def test_what_goes_equals_a_search_of_all_windows(spark, window, variety):
    """Passages at random places, copies, few different words, and odd texts and keys."""
    rng = random.Random(window * variety)
    words = [f"w{number}" if number % 5 else f"é{number}\x1c" for number in range(variety)]
    passages = [rng.choices(words, k=rng.randint(window, 60)) for _ in range(12)]
    rows = []
    for key in range(160):
        line = rng.choices(words, k=rng.randint(0, 90))
        for _ in range(rng.randint(0, 3)):
            passage, at = rng.choice(passages), rng.randint(0, len(line))
            line[at:at] = passage[rng.randint(0, 5) : len(passage) - rng.randint(0, 5)]
        rows.append((key * 7 % 160, rng.choice([" ", "\n", " \t\x0b"]).join(line), "x", None))
    rows += [(200 + at, rows[3][1], "x", None) for at in range(20)] + [(150, rows[5][1], None, None), rows[9], rows[9]]
    rows += [(300, None, None, None), (301, "", None, None), (None, rows[3][1], None, None), (302, f"{rows[8][1]} " * 200, None, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window)
    assert Counter(map(tuple, found.collect())) == Counter(kept_words(rows, window))


def test_an_empty_table_stays_empty(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_several_small_automata_find_what_one_finds(monkeypatch):
    rng = random.Random(1)
    lines = [[b"w%d" % rng.randrange(300) for _ in range(400)] for _ in range(5)]
    phrases = [(rng.randrange(5), b" ".join(line[at : at + 20])) for line in lines for at in range(0, 380, 31)]
    documents = list(enumerate(lines))
    whole = repeated_passages.repeated_words(documents, phrases)
    monkeypatch.setattr(repeated_passages, "HELD", 10)
    parts = repeated_passages.repeated_words(documents, phrases)
    assert all(map(np.array_equal, whole, parts)) and any(part.any() for part in parts)
