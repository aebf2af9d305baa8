"""Tables as files and folders, mended census sheets, and results that outlive later runs."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from comarca import schemas
from comarca.operators.versions import upsert_versioned
from comarca.streaming.jobs import stream_table
from comarca.tables import RegionalTables


@pytest.fixture
def foldered(spark, small, tmp_path):
    """The small tables, each as a folder of three parts."""
    for name, schema in schemas.RAW.items():
        spark.read.schema(schema).parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_a_folder_of_parts_reads_like_one_file(spark, small, foldered):
    shutil.copytree(f"{foldered}/school_register.parquet", f"{foldered}/school_register_old.parquet")
    for name in schemas.RAW:
        assert RegionalTables(spark, foldered).raw(name).exceptAll(RegionalTables(spark, small).raw(name)).count() == 0
        assert RegionalTables(spark, foldered).raw(name).count() == RegionalTables(spark, small).raw(name).count()
    for folder in (small, foldered):
        query = stream_table(spark, folder, "school_register").writeStream.format("memory").queryName("arrived").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("arrived").count() == RegionalTables(spark, small).school_register.count()


def test_a_missing_table_stops_the_job(spark, tmp_path):
    with pytest.raises(AnalysisException, match="school_register"):
        RegionalTables(spark, str(tmp_path)).school_register.count()


def test_a_merge_that_stops_leaves_the_old_version(spark, tmp_path):
    path = str(tmp_path / "versions-of-a-table")
    rows = lambda value: spark.createDataFrame([(1, value)], "k long, v string").withColumn("t", F.current_timestamp())
    upsert_versioned(spark, path, rows("old"), ["k"], "t")
    with pytest.raises(Exception, match="stopped for the test"):
        broken = rows("new").withColumn("v", F.raise_error(F.lit("stopped for the test")).cast("string"))
        upsert_versioned(spark, path, broken, ["k"], "t")
    assert os.path.isdir(path)
    none = spark.createDataFrame([], "k long, v string, t timestamp")
    assert [row.v for row in upsert_versioned(spark, path, none, ["k"], "t").collect()] == ["old"]
