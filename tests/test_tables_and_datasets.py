"""Normalised tables, datasets, summaries and audits against their SQL statements."""

from __future__ import annotations

import textwrap

import pytest

from comarca.plans import datasets as D
from comarca.plans import datasets_sql as DS
from comarca.plans import normalised_sql as NS

from .oracle import  rows_of_sql


def _title(s):
    return s.title()


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_share_extremes(spark, request, which):
    folder = request.getfixturevalue(which)
    shares = sorted(D.gender_share_by_sector(spark, folder).collect(), key=lambda r: r["position"])
    ordered = [(r["sector"], r["label"], r["share"]) for r in shares]
    assert all(label == textwrap.fill(_title(sector), width=40) for sector, label, _ in ordered)
    k = min(5, len(ordered))
    national = list(rows_of_sql(folder, DS.NATIONAL_FEMALE_SHARE_SQL, ["share"]))[0][0]
    got = sorted(D.share_extremes(spark, folder).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 2 * k + 1))
    assert [(r["sector"], r["label"], r["share"]) for r in got] == (ordered[:k] + ordered[len(ordered) - k:])[::-1]
    assert all(round(r["national_share"], 6) == national for r in got)


def test_approx_distinct_schools_within_five_percent(spark, medium):
    got = {r["jurisdiccion"]: (r["rows"], r["distinct_schools"])
           for r in D.approx_distinct_schools_by_province(spark, medium).collect()}
    want = rows_of_sql(medium, "SELECT jurisdiccion, count(*), count(DISTINCT cueanexo) FROM school_register "
                               "GROUP BY jurisdiccion")
    assert len(got) == len(want)
    for j, rows, exact in want:
        assert got[j][0] == rows
        assert abs(got[j][1] - exact) <= 0.05 * exact


def _latest_check(df, raw, keys, stamp):
    """Each key once; each output row is one of the key's rows with the latest stamp."""
    import pandas as pd
    got = df.toPandas()
    assert not got.duplicated(keys).any()
    pdf = raw.toPandas()
    assert len(got) == len(pdf.drop_duplicates(keys))
    best = pdf.assign(_s=pdf[stamp].fillna(pd.Timestamp.min)).groupby(keys, dropna=False)["_s"].transform("max")
    winners = pdf[pdf[stamp].fillna(pd.Timestamp.min) == best]
    cols = list(got.columns)
    allowed = {tuple(r) for r in winners[cols].astype(str).itertuples(index=False)}
    assert all(tuple(r) in allowed for r in got[cols].astype(str).itertuples(index=False))
