"""Tests comparing broadcast and Bloom filter joins of large rows with regular joins."""

import pytest
from pyspark.sql import functions as F

from rxmill.sources.bulky import BLOOM_FILTER_WORDS_KEY, bloom_filter_join
from rxmill.sources.scratch import BROADCAST_SETTING
from tests.helpers import to_multiset

NO_BROADCAST_CONF = {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session config values, and unset them on teardown."""
    modified_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            modified_keys.append(key)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


def count_shuffled_records(plan, column):
    """Count the shuffle records written by an executed plan's exchanges that include ``column``."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    shuffles_column = (
        plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return records_written + sum(
        count_shuffled_records(child, column) for child in children
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "settings",
    [{}, NO_BROADCAST_CONF, {**NO_BROADCAST_CONF, BLOOM_FILTER_WORDS_KEY: 1}],
)
def test_result_matches_regular_join(spark, configure, settings, how):
    key_exprs = ["nullif(id % 150, 3) AS number", "string(id % 2) AS site"]
    left_df = spark.range(400).selectExpr(
        "id AS word", *key_exprs, "'own' AS bits", "1 AS `a.b`"
    )
    right_df = spark.range(0, 600, 3).selectExpr(*key_exprs, "id AS partner")
    expected_df = left_df.join(right_df, ["site", "number"], how)
    configure(settings)
    joined_df = bloom_filter_join(
        left_df, right_df, ["site", "number"], how, "partners"
    )
    assert joined_df.columns == expected_df.columns and to_multiset(
        joined_df
    ) == to_multiset(expected_df)


def test_semi_and_anti_joins_with_empty_right_side(spark, configure):
    configure(NO_BROADCAST_CONF)
    left_df, empty_df = spark.range(5), spark.range(0)
    counts = [
        bloom_filter_join(left_df, empty_df, ["id"], how, "none").count()
        for how in ("semi", "anti")
    ]
    assert counts == [0, 5]


def test_most_unmatched_rows_skip_the_shuffle(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            BLOOM_FILTER_WORDS_KEY: 100,
            "spark.sql.adaptive.enabled": False,
        }
    )
    left_df = spark.range(50_000).withColumn("body", F.md5(F.col("id").cast("string")))
    joined_df = bloom_filter_join(
        left_df, spark.range(1000), ["id"], "left", "partners"
    )
    assert len(joined_df.collect()) == 50_000
    assert (
        1000
        <= count_shuffled_records(
            joined_df._jdf.queryExecution().executedPlan(), "body"
        )
        < 5900
    )


def test_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="same types"):
        bloom_filter_join(
            spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"], "semi", "ids"
        )
