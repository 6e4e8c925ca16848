from pyspark.sql import functions as F

from corvid.session import checkpoint_dir, checkpoint_partitioned, cut_lineage, scratch_path
from corvid.sources.files import object_store_options, run_stamp


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir() == folder
    assert scratch_path(spark, "x").startswith(folder)


def test_checkpoints_cut_lineage_and_keep_partitioning(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    cut = cut_lineage(df.filter("k > 2"))
    assert "Scan ExistingRDD" in cut._jdf.queryExecution().executedPlan().toString()
    kept = checkpoint_partitioned(df.repartition(4, "k"))
    part = kept._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    assert part.startswith("hashpartitioning(k")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_settings_helpers():
    import datetime as dt
    assert run_stamp(dt.datetime(2024, 1, 5, 10, 15)) == "20240105_101500"
    opts = object_store_options("https://store.example:9000")
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "https://store.example:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"


def test_csv_round_trip_with_a_declared_schema(spark, scratch):
    import os
    from corvid.sources.files import read_csv, write_csv
    from corvid.sources.tables import SCHEMAS
    zones = spark.createDataFrame([(1, "A", "Z", None), (2, "B", "Y, with comma", "Core")],
                                  SCHEMAS["zones"])
    path = write_csv(zones, os.path.join(scratch, "zones"), single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    typed = read_csv(spark, path, SCHEMAS["zones"])
    assert dict(typed.dtypes)["LocationID"] == "int"
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, zones.collect()))
    untyped = read_csv(spark, path)
    assert set(dict(untyped.dtypes).values()) == {"string"}
