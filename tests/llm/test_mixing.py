"""Test source mixing: the Poisson inverse CDF, source proportions and output shuffling."""

import math
import statistics
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from rowmark.llm import mix_sources, source_rates
from rowmark.llm.frames import replicate_rows
from rowmark.llm.mixing import poisson_quantile
from rowmark.llm.queries import mixed_documents
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, collect_rows, sample_folder

SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture
def corpus(spark):
    """Build 9,000 ``web`` documents and 1,000 ``books`` documents that are three times as long."""
    return spark.range(10_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "IF(id < 9000, 'web', 'books') AS source",
        "IF(id < 9000, 'a', 'abc') AS text",
    )


def test_poisson_quantile_matches_reference(table):
    def reference_quantile(mean: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = list(
        product([1e-9, 0.3, 1.0, 7.5, 90.0, 5000.0], [1e-6, 0.2, 0.5, 0.9, 0.999999])
    )
    df = table("mean double, u double", *cases, (0.0, 0.999))
    actual = df.withColumn("count", poisson_quantile(F.col("mean"), F.col("u")))
    assert_rows(
        actual,
        [*((*case, reference_quantile(*case)) for case in cases), (0.0, 0.999, 0)],
    )


def test_sampling_rates_depend_on_source_weight_and_size(table):
    docs = table(
        SCHEMA,
        (1, "a", "123456"),
        (2, None, "12"),
        (3, "empty", None),
        (4, "unnamed", "12"),
    )
    rates = source_rates(docs, {"a": 1, None: 3, "empty": 5, "absent": 9}, epochs=2)
    expected = [("a", 6, 0.25, 5 / 6), (None, 2, 0.75, 7.5), ("empty", 0, 0.0, 0.0)]
    assert_rows(rates, [*expected, ("unnamed", 2, 0.0, 0.0)])
    with pytest.raises(ValueError, match="not negative"):
        source_rates(docs, {"a": -1})


def test_poisson_sampling_matches_source_weights(corpus, any_blocks):
    rows = collect_rows(mix_sources(corpus, {"web": 1, "books": 3}))
    sizes = {
        name: sum(len(row[2]) for row in rows if row[1] == name)
        for name in ("web", "books")
    }
    assert sizes == pytest.approx({"web": 3000, "books": 9000}, rel=0.06)
    copies = Counter(doc_id for doc_id, *_ in rows)
    assert statistics.variance(
        copies[doc_id] for doc_id in range(9000, 10_000)
    ) == pytest.approx(3, rel=0.15)
    assert {(row[0], row[3]) for row in rows} == {
        (d, n) for d in copies for n in range(copies[d])
    }
    # The output is shuffled: sources are interleaved and copies of a document are rarely adjacent.
    assert sum(row[1] == "web" for row in rows[:500]) == pytest.approx(250, abs=40)
    assert sum(a[0] == b[0] for a, b in zip(rows, rows[1:])) < 15


def test_rows_and_order_depend_on_seed_not_partitioning(corpus):
    baseline, repartitioned, reseeded = (
        collect_rows(mix_sources(df, {}, 1.0, unit="documents", seed=seed))
        for df, seed in [(corpus, 1), (corpus.repartition(5), 1), (corpus, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_edge_case_rows_are_sampled_at_expected_rate(table):
    rows = [
        (None, None, "a"),
        (1, "s", None),
        (2, "s", "é" * 100_000),
        *[(3, "s", "same")] * 4,
    ]
    docs = with_conflicting_columns(
        table(SCHEMA, *rows).coalesce(2), "copy"
    ).withColumn("m", F.expr("map(1, 2)"))
    mixed = mix_sources(docs, {"s": 6, None: 1}, epochs=60, unit="documents")
    assert mixed.columns == docs.columns
    sample_counts = Counter(collect_rows(mixed.select("doc_id", "source", "text")))
    assert sample_counts == pytest.approx(
        {row: 60 * n for row, n in Counter(rows).items()}, rel=0.4
    )
    assert (
        mix_sources(docs, {}).count()
        == mix_sources(table(SCHEMA), {"s": 1}).count()
        == 0
    )


def test_row_replication_is_distributed_across_partitions(spark):
    copies = replicate_rows(
        spark.range(1).selectExpr("id AS draw", "100000L AS times"), 100_000
    )
    rows = collect_rows(copies.select("copy", F.spark_partition_id()))
    assert sorted(copy for copy, _ in rows) == list(range(100_000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 30_000


def test_sample_corpus_mix_matches_source_weights(spark):
    mixed = mixed_documents(spark, sample_folder("sf0.1"))
    sizes = dict(collect_rows(mixed.groupBy("source").agg(F.sum(F.length("text")))))
    proportions = [
        sizes[name] / sum(sizes.values()) for name in ("src0", "src1", "src9")
    ]
    assert proportions == pytest.approx([3 / 24, 2 / 24, 1 / 24], rel=0.25)
