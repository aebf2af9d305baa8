"""Hand-built inputs with known answers for the operators' tricky cases."""

from __future__ import annotations

import textwrap

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from comarca import schemas
from comarca.config import DEFAULTS
from comarca.functions.codes import flag_set, recode, strip_text, zero_pad
from comarca.functions.text import format_millions, format_percent, rate_per, title_case, wrap_text
from comarca.operators import census, datasets, normalise, reports, versions
from comarca.operators.relational import rank_by_counts, rank_counted


def _sheet(spark, rows, name="s.xlsx"):
    """Census cells: 13 preamble rows, then ``rows`` as (c1, c2)."""
    data = [(name, i, None, None, None, None, None) for i in range(13)]
    data += [(name, 13 + i, None, c1, c2, None, None) for i, (c1, c2) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CENSUS_SHEET)


def test_census_blocks(spark):
    rows = [("note", None), ("AREA # 02007", " Alfa "), ("Edad", "Casos"), ("2", "1"), ("3", "10"),
            ("5", "20"), ("6", "30"), ("12", "40"), (" 13", "50"), ("17", "60"), ("18", "2"),
            ("Total", "999"), ("  AREA # 94015", "Beta"), ("Edad", "Casos"), ("40", "7"), ("Total", "7"),
            ("RESUMEN", None), ("Edad", "Casos"), ("4", "5000"), ("Total", "5000")]
    got = {r["department_id"]: r for r in census.census_populations(_sheet(spark, rows)).collect()}
    assert set(got) == {"02007", "94014"}
    a = got["02007"]
    assert (a["department"], a["pop_kindergarten"], a["pop_primary"], a["pop_secondary"], a["pop_total"]) == \
        ("Alfa", 30, 70, 110, 999)
    b = got["94014"]
    assert (b["pop_kindergarten"], b["pop_primary"], b["pop_secondary"], b["pop_total"]) == (0, 0, 0, 7)
    mismatch = census.census_total_mismatch(_sheet(spark, rows)).collect()
    assert [(r["department_id"], r["printed_total"], r["summed_total"]) for r in mismatch] == [("02007", 999, 213)]


def test_census_layout_errors(spark):
    rows = [("AREA # 02007", "Alfa"), ("Edad", "Casos"), ("1", "x"), ("Total", "5"),
            ("AREA # 02014", "Beta"), ("Edad", "Casos"), ("1", "3")]
    cells = _sheet(spark, rows)
    problems = sorted((r["row_index"], r["problem"]) for r in census.census_block_errors(cells).collect())
    assert problems == [(15, "bad_number"), (17, "no_total")]
    with pytest.raises(Exception, match="s.xlsx row"):
        census.census_populations(cells).collect()


def test_codes(spark):
    df = spark.createDataFrame([("2007",), ("123456",), (None,), (" \t1 ",)], "c string")
    got = df.select(zero_pad("c", 5).alias("p"), flag_set("c").alias("f"), strip_text("c").alias("s")).collect()
    assert [r["p"] for r in got[:3]] == ["02007", "123456", None]
    assert [r["f"] for r in got] == [False, False, False, True]
    assert got[3]["s"] == "1"


def test_school_recode_runs_once(spark):
    df = spark.createDataFrame([("2115001",), ("2105001",), ("S/D",)], "codigo_localidad string")
    got = [r[0] for r in df.select(normalise.school_department_code("codigo_localidad")).collect()]
    assert got == ["02105", "02035", "00000"]
    assert [r[0] for r in spark.createDataFrame([("06217",)], "c string").select(
        recode("c", DEFAULTS.employment_recode)).collect()] == ["06218"]


def test_labels(spark):
    df = spark.createDataFrame([("AGUA/GAS (ENSEÑANZA)", 3_000_000, 0.4321)], "s string, n long, r double")
    row = df.select(title_case("s").alias("t"), format_millions("n").alias("m"),
                    format_percent("r").alias("p"), rate_per(F.lit(5), F.lit(0)).alias("z"),
                    rate_per(F.lit(5), F.lit(2000)).alias("q")).first()
    assert (row["t"], row["m"], row["p"], row["z"], row["q"]) == ("Agua/Gas (Enseñanza)", "3.0 M", "43.21%", None, 2.5)
    long = "COMERCIO AL POR MAYOR Y AL POR MENOR; REPARACIÓN DE VEHÍCULOS AUTOMOTORES Y MOTOCICLETAS"
    wrapped = spark.createDataFrame([(long,)], "s string").select(wrap_text(title_case("s")).alias("w")).first()["w"]
    assert wrapped == textwrap.fill(long.title(), width=40)


def _employment(spark, rows):
    return spark.createDataFrame(
        [(a, d, g, e, 1, x) for a, d, g, e, x in rows],
        "activity_code long, department_id string, gender string, employees long, establishments long, exporters long")


def _departments(spark, rows):
    return spark.createDataFrame(
        [(d, n, p, 0, 0, 0, 0) for d, n, p in rows],
        "department_id string, department string, province string, pop_kindergarten long, pop_primary long, "
        "pop_secondary long, pop_total long")


def test_leading_activity_uses_all_departments_and_keeps_ties(spark):
    deps = _departments(spark, [("A", "A", "P"), ("B", "B", "P"), ("C", "C", "P"), ("D", "D", "P"),
                                ("E", "E", "Q"), ("F", "F", None)])
    jobs = _employment(spark, [(11111, "A", "M", 30, 0), (11111, "A", "V", 20, 0), (11112, "A", "M", 50, 0),
                               (851010, "B", "M", 25, 0), (471110, "B", "M", 15, 0), (471120, "B", "M", 15, 0),
                               (851010, "C", "M", 25, 0), (851010, "E", "M", 70, 0)])
    got = sorted(tuple(r) for r in reports.leading_activity(deps, jobs).collect())
    assert got == [("P", "A", "011", 50), ("P", "A", "011", 50), ("P", "B", "851", 25)]


def test_ranks_leave_gaps_and_positions_are_unique(spark):
    df = spark.createDataFrame([("P", 5), ("P", 5), ("P", 1), ("P", 0), (None, 3)], "province string, v long")
    ranked = rank_by_counts(df, ["province"], "v", "r")
    got = sorted((r["province"] or "", r["v"], r["r"]) for r in ranked.collect())
    assert got == [("", 3, 1), ("P", 0, 4), ("P", 1, 3), ("P", 5, 1), ("P", 5, 1)]
    counted = df.groupBy("province", "v").count()
    numbered = rank_counted(counted, "province", "v", [], "count", "r").collect()
    assert sorted(r["position"] for r in numbered) == [1, 2, 3, 4, 5]
    order = [(r["province"], r["v"], r["r"]) for r in sorted(numbered, key=lambda r: r["position"])]
    assert order == [("P", 5, 1), ("P", 5, 1), ("P", 1, 3), ("P", 0, 4), (None, 3, 1)]


def test_box_summary(spark):
    df = spark.createDataFrame([("X", v) for v in (1, 2, 3, 4, 5, 100)], "g string, v long")
    row = datasets.box_summary(df, "g", "v").first()
    assert (row["q1"], row["q2"], row["q3"], row["whisker_low"], row["whisker_high"], row["outliers"]) == \
        (2.25, 3.5, 4.75, 1, 5, [100])


def test_latest_version_wins_and_null_loses(spark):
    df = spark.createDataFrame(
        [(1, "old", "2020-01-01 00:00:00"), (1, "new", "2021-01-01 00:00:00"), (1, "none", None),
         (2, "only", None), (2, "only", None)], "k long, v string, t string"
    ).withColumn("t", F.col("t").cast("timestamp"))
    got = {r["k"]: r["v"] for r in versions.latest_per_key(df, ["k"], "t").collect()}
    assert got == {1: "new", 2: "only"}
    newer = spark.createDataFrame([(2, "fresh", "2022-01-01 00:00:00")], "k long, v string, t string").withColumn(
        "t", F.col("t").cast("timestamp"))
    merged = {r["k"]: r["v"] for r in versions.merge_latest(df, newer, ["k"], "t").collect()}
    assert merged == {1: "new", 2: "fresh"}


def test_school_levels_flags(spark):
    # Made-up register rows: padded, zero and missing flags.
    raw = spark.createDataFrame([
        Row(cueanexo=1, comun=" 1 ", nivel_inicial_jardin="1\t", primario="0", secundario=None),
        Row(cueanexo=2, comun="0", nivel_inicial_jardin="1", primario="1", secundario="1"),
        Row(cueanexo=3, comun="1", nivel_inicial_jardin="1.0", primario=" 1", secundario="1"),
    ])
    got = sorted(tuple(r) for r in normalise.school_levels(raw).collect())
    assert got == [(1, "Jardin"), (3, "Primaria"), (3, "Secundaria")]


def test_upsert_keeps_versions_and_newer_rows_win(spark):
    import tempfile
    path = tempfile.mkdtemp(prefix="upsert-") + "/current"

    def rows(data):
        return spark.createDataFrame(data, "k long, v string, t string").withColumn("t", F.col("t").cast("timestamp"))

    first = versions.upsert_versioned(spark, path, rows([(1, "a", "2020-01-01 00:00:00"), (1, "b", "2021-01-01 00:00:00"),
                                                         (2, "c", "2020-01-01 00:00:00")]), ["k"], "t")
    assert {r["k"]: r["v"] for r in first.collect()} == {1: "b", 2: "c"}
    second = versions.upsert_versioned(spark, path, rows([(1, "old", "2019-01-01 00:00:00"),
                                                          (2, "new", "2022-01-01 00:00:00"),
                                                          (3, "d", None)]), ["k"], "t")
    assert {r["k"]: r["v"] for r in second.collect()} == {1: "b", 2: "new", 3: "d"}
    assert sorted(r.version for r in spark.read.parquet(f"{path}/versions").collect()) == [1, 2]
    assert {r["k"]: r["v"] for r in first.collect()} == {1: "b", 2: "c"}


def test_sector_concentration(spark):
    from comarca.operators import summaries

    departments = spark.createDataFrame(
        [("02007", "Norte"), ("02014", "Norte"), ("06028", "Sur")], "department_id string, province string")
    activities = spark.createDataFrame(
        [(11, "Agro"), (12, "Agro"), (21, "Minas"), (31, "Textil")], "activity_code int, sector string")
    employment = spark.createDataFrame([
        ("02007", 11, 30), ("02014", 12, 10), ("02007", 21, 40), ("02014", 31, None),  # Norte: 40 / 40 / null
        ("06028", 31, 50), ("06028", 99, 1000),       # Sur: one sector; activity 99 is not catalogued
        ("99999", 21, 5),                              # unknown department: NULL province
        ("06028", 21, 0),                              # a sector with no employees
    ], "department_id string, activity_code int, employees long")
    got = {r["province"]: r for r in summaries.sector_concentration(departments, employment, activities).collect()}
    assert set(got) == {"Norte", "Sur", None}
    norte = got["Norte"]
    assert (norte["employees"], norte["sectors"], norte["largest_sector"]) == (80, 2, "Agro")
    assert norte["hhi"] == pytest.approx(0.5) and norte["largest_share"] == pytest.approx(0.5)
    sur = got["Sur"]
    assert (sur["employees"], sur["sectors"], sur["largest_sector"], sur["hhi"]) == (50, 1, "Textil", 1.0)
    assert got[None]["hhi"] == 1.0


def test_school_level_gaps(spark):
    per_school = spark.createDataFrame([
        ("P", "a", "Primaria", 100, 10, 10.0), ("P", "b", "Primaria", 200, 10, 20.0),
        ("P", "c", "Primaria", 300, 10, 30.0), ("P", "d", "Primaria", 50, 0, None),
        ("P", "e", "Primaria", 0, 0, None), ("P", "a", "Jardin", 40, 2, 20.0),
    ], "province string, department string, level string, population long, schools long, "
       "population_per_school double")
    got = sorted((r["department"], r["level"], r["gap"], r["threshold"])
                 for r in datasets.school_level_gaps(per_school, 0.5).collect())
    # Primary median of 10, 20, 30 is 20: only c lies above; d has children and no school; e has neither.
    assert got == [("c", "Primaria", "above_percentile", 20.0), ("d", "Primaria", "no_school", 20.0)]


@pytest.mark.parametrize("rows,where", [
    ([("AREA # 02007", "Alfa"), ("Edad", "Casos"), ("3", "1o"), ("Total", "1")], "s.xlsx row 15"),
    ([("AREA # 02007", "Alfa"), ("Edad", "Casos"), ("3", "10")], "s.xlsx row 13"),
    ([("AREA # 02007", "Alfa"), ("Edad", "Casos"), ("3", "10"), ("Total", "diez")], "s.xlsx row 13"),
])
def test_malformed_block_stops_readers_of_codes_only(spark, rows, where):
    cells = _sheet(spark, rows)
    with pytest.raises(Exception, match=where):
        census.census_populations(cells).select("department_id").collect()


def test_province_of_first_record_across_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up records: the same department code carries different province names in two files.
    files = {
        "employment_records_a.parquet": [("6028", "Sur"), ("2007", "CABA"), ("2007", "Norte")],
        "employment_records_b.parquet": [("2007", "Este"), ("6028", "Oeste"), ("94021", "Tierra")],
    }
    for name, rows in files.items():
        pq.write_table(pa.table({"in_departamentos": [c for c, _ in rows], "provincia": [p for _, p in rows]}),
                       tmp_path / name)
    want = {}
    for name in sorted(files):
        for code, province in files[name]:
            want.setdefault(code.zfill(5), "Buenos Aires" if province == "CABA" else province)
    got = {r["department_id"]: r["province"]
           for r in normalise.first_province_by_department(spark.read.parquet(str(tmp_path))).collect()}
    assert got == want == {"06028": "Sur", "02007": "Buenos Aires", "94021": "Tierra"}
