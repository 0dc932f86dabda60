"""Tests for concurrent step execution."""

import time

import pytest

from flatledger.runtime import run_concurrently, meanwhile


def test_results_are_returned_in_submission_order(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: 0) == [3, 0]


def test_step_failure_propagates_after_other_steps_complete(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError), meanwhile(
        spark, lambda: 1 / 0, run_slow_step
    ):
        completed.append("block")
    assert completed == ["block", "slow"]
