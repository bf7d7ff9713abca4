"""Tests that results are unchanged when shuffle output is lost mid-run, as on executor failure."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowmark import llm
from tests.support import settings

OPERATORS = {
    "packing": lambda docs: llm.pack_documents(docs, [64, 128], shard_bytes=2000),
    "mixing": lambda docs: llm.mix_sources(docs, {"hot": 1}, 0.5),
    "near duplicates": llm.drop_near_duplicates,
    "scores": lambda docs: llm.score_texts(
        docs, F.col("doc_id") > 9, 2, block_bytes=2000
    ),
}


@pytest.fixture
def uncoalesced(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputation_after_shuffle_loss_gives_same_result(
    spark, tiny_blocks, uncoalesced, name
):
    docs = spark.range(300, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id",
        "IF(doc_id % 2 = 0, 'hot', string(doc_id % 7)) AS source",
        "repeat(md5(string(doc_id % 200)) || ' word ', int(doc_id % 4) + 1) AS text",
    )
    sc = spark.sparkContext
    rdd = OPERATORS[name](docs).rdd.map(repr)
    partition_ids = list(range(rdd.getNumPartitions()))
    expected = rdd.collect()
    before_loss = sc.runJob(rdd, list, partition_ids[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after_loss = sc.runJob(rdd, list, partition_ids[1::2])
    assert (
        before_loss
        and after_loss
        and Counter(before_loss + after_loss) == Counter(expected)
    )
