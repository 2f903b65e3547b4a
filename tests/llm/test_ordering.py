import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.llm.ordering import with_prefix_sum
from tests.llm.corpus import to_multiset

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("by", [[], ["source"]])
def test_prefix_sum_matches_window_without_partition_skew(spark, by):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 7) source", "id % 5 size"
    )
    window = (
        Window.partitionBy(*by).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = to_multiset(
        df.withColumn("before", F.zeroifnull(F.sum("size").over(window)))
    )
    with runtime.settings(spark, MANY_PARTITIONS_CONF):
        result = with_prefix_sum(df, "before", "size", ["id"], by)
        actual = result.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in actual) == expected
    assert max(to_multiset(row[-1:] for row in actual).values()) < 1500
