"""Price model: keyed split laws, and boosted trees beating the per-neighbourhood mean."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rally.jobs import listings as jobs
from rally.sources.raw import load


def test_split_is_keyed_and_complete(spark, data_root):
    s = jobs.train_test_split(spark, f"{data_root}/sf0.001")
    again = jobs.train_test_split(spark, f"{data_root}/sf0.001").repartition(7)
    assert s.count() == s.select("listing_id").distinct().count()
    assert s.exceptAll(again).count() == 0
    share = s.where(F.col("fold") == "test").count() / s.count()
    assert 0.1 < share < 0.3
