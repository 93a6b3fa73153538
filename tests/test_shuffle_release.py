"""Tests that eager shuffle file cleanup stays enabled while any thread requests it."""

from reelmine.plans import scratch


def test_out_of_order_context_exits_keep_cleanup_enabled_then_restore_config(spark):
    original_value = spark.conf.get(scratch._SHUFFLE_CLEANUP)
    first = scratch.releasing_shuffles(spark)
    second = scratch.releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP) == original_value
