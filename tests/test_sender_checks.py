"""Sender verdicts on their own equal those shown in the full profile."""

import os

from beaconlake.plans import batch
from tests.compare import assert_same_rows, spark_rows


def test_verdicts_equal_those_of_the_profile(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    checks = batch.check_senders(spark, folder)
    assert_same_rows(spark_rows(checks), spark_rows(batch.sender_profile(spark, folder), checks.columns))
