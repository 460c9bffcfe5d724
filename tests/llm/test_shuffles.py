import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logweir.llm.shuffles import salted_join, sum_vectors, vector_row, prefilter_by_hash
from logweir.session import unless_set


def test_salted_join_spreads_hot_key_without_relying_on_aqe(spark):
    skewed_df = spark.range(8_000).withColumn(
        "k", F.greatest(F.col("id") - 7_990, F.lit(0))
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("k"), F.lit("known").alias("value")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with unless_set(spark, conf):
        joined_df = salted_join(skewed_df, lookup_df, "k", ["id"], "left")
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("value"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (8_000, 7_995)
    assert max(row[1] for row in partition_counts) < 4_000


def test_hash_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).withColumn("hash", F.xxhash64("id"))
    filtered_df = prefilter_by_hash(df, df.filter("id < 500"), "hash")
    assert filtered_df.filter("id < 500").count() == 500 and filtered_df.count() < 510


def test_sum_vectors_aggregates_across_multiple_levels(spark):
    vectors_df = spark.createDataFrame(
        pa.concat_tables(vector_row(shard, np.array([1, shard])) for shard in range(40))
    )
    assert sum_vectors(vectors_df, 40).tolist() == [40, 780]
    assert sum_vectors(vectors_df.limit(0), 40) is None
