"""Dependencies between columns and suggested departments, against plain searches of small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from pathlib import Path
from pyspark.sql import functions as F
from comarca.operators.linkage import locality_code_suggestions
from comarca.operators.quality import key_violations_of, register_duplicate_rows, repeated_rows


def all_rules(rows, columns, only_determined, tolerated):
    """Every smallest set that determines a column, by trying all sets."""
    found = {}
    for column in columns if rows else ():
        others = [c for c in columns if c != column and c not in only_determined]
        for size in range(len(others) + 1):
            for chosen in combinations(others, size):
                if any(target == column and set(part) <= set(chosen) for part, target in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[columns.index(c)] for c in chosen)][row[columns.index(column)]] += 1
                exceptions = sum(sum(values.values()) - max(values.values()) for values in groups.values())
                if exceptions <= len(rows) * tolerated:
                    found[chosen, column] = exceptions
    return {(tuple(sorted(chosen)), column, n) for (chosen, column), n in found.items()}


def test_departments_are_suggested_by_name(spark):
    departments = spark.createDataFrame(
        [("06007", "Río Azul"), ("06014", "Rio Azur"), ("06021", "Las Lomas"), ("10007", "Las Lomas"), (None, "Nada")],
        "department_id string, department string")
    rows = [("Norte", "Las Lomas", "6021001")] * 3 + [("Norte", "Las Lomas", "10007001"), ("Sur", "x", "10007001"), ("Sur", "x", "6007001")]
    rows += [("Norte", "LAS  LOMÁS", None)] * 2 + [("Norte", "Las Lomitas", "S/D"), ("Norte", "rio azu", "6999001")]
    rows += [("Norte", "Ciudad", None), ("Norte", "", None), ("Sur", "Rio Azul", None), ("Oeste", "Las Lomas", None)]
    register = spark.createDataFrame(rows, "jurisdiccion string, departamento string, codigo_localidad string")
    assert set(map(tuple, locality_code_suggestions(register, departments).collect())) == {
        ("Norte", "LAS  LOMÁS", 2, 0, "06021"), ("Norte", "Las Lomitas", 1, 2, "06021"), ("Norte", "rio azu", 1, 1, None),
        ("Norte", "Ciudad", 1, None, None), ("Norte", "", 1, None, None),
        ("Sur", "Rio Azul", 1, 0, "06007"),  # as many rows lie in province 06 as in 10
        ("Oeste", "Las Lomas", 1, None, None)}


def test_only_repeated_keys_are_compared(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c"), (None, "c"), (3, "d")]
    table = spark.createDataFrame(rows, "key int, value string")
    repeated = repeated_rows(table, "key")
    assert repeated.count() == 5
    found = key_violations_of(repeated, "t", "key", ["value"]).collect()
    assert set(map(tuple, found)) == {("t", "1", 3, 2), ("t", None, 2, 1)}
    assert set(map(tuple, found)) == set(map(tuple, key_violations_of(table, "t", "key", ["value"]).collect()))
    assert repeated.where(F.col("key") == 2).count() == 0


def test_registered_versions_are_told_apart_without_shuffling_their_texts(spark, capsys):
    """Made-up rows: texts that are alike once joined, a NULL in another place, and a NULL beside an empty text."""
    day, later = datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [(1, "ab", "c", day), (1, "a", "bc", day), (1, "a", "bc", day), (1, "a", "bc", later)]
    rows += [(2, None, "a", day), (2, "a", None, day), (2, "", "a", day), (2, "-", "a", day), (2, None, "a", day)]
    rows += [(3, "a", "1:b", None), (3, "a1:b", "", None), (None, None, None, None), (None, None, None, None), (4, "a", "b", day)]
    register = spark.createDataFrame(rows, "cueanexo bigint, nombre string, mail string, fecha_actualizacion timestamp")
    found = register_duplicate_rows(register)
    assert set(map(tuple, found.collect())) == {
        (1, 4, 3, 1, later), (2, 5, 4, 1, day), (3, 2, 2, 0, None), (None, 2, 1, 1, None)}

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a register too large to broadcast
    try:
        register_duplicate_rows(register).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("nombre" in columns or "mail" in columns for columns in shuffled)
