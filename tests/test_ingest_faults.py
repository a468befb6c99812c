"""Made-up input that once stopped an ingest or left wrong rows behind."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tablesift.plans import  valuations, wells
from tablesift.session import exists, work_path
from tablesift.streaming import ingest


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_redelivery_with_another_month_is_written_once(spark, folder):
    one = wells.dedup_readings(wells.readings(spark, folder)).limit(5)
    table = work_path(spark, "readings-test")
    write = ingest.ingest_readings_batch(table)
    write(one, 0)
    write(one.withColumn("read_at", F.col("read_at") + datetime.timedelta(days=70)), 1)
    assert ingest.read_readings_table(spark, table).count() == 5


def test_view_and_side_outputs(spark, folder):
    assert wells.scored_view_job(spark, folder).columns == spark.table("scored_readings").columns
    assert "reading_id" in spark.table("scored_readings").columns
    wells.dbscan_noise_job(spark, folder)
    valuations.drop_sparse_columns_job(spark, folder)
    base = os.path.dirname(work_path(spark, "x"))
    assert exists(spark, f"{base}/noise-readings-*/count/*.parquet")
    assert exists(spark, f"{base}/dense-valuations-*/rows/*.parquet") and not exists(spark, f"{base}/nothing-*")
