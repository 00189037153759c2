"""Page bodies that are and aren't one JSON array of records, and records of unusual shape. All made up."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from stridespark.functions.text import snapshot_day


def _records(spark, *records):
    return spark.createDataFrame([(json.dumps(r),) for r in records], "j string").select(F.parse_json("j").alias("record"))


def test_fourteen_digits_that_are_no_date_name_no_day(spark):
    assert spark.range(1).select(snapshot_day(F.lit("20241399000000")).alias("d")).first().d is None
