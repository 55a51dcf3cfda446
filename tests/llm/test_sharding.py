from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milkrun.llm import sharding
from milkrun.operators.ordered import HOT_GROUP_ROWS
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.plans import get_physical_plan


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)

    permutation_counts = Counter(
        tuple(sharding.fisher_yates(4, rng)) for _ in range(24_000)
    )

    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_write_shards_preserves_rows_and_assigns_contiguous_slots(spark, tmp_path):
    rows = [(n, f"text {n}", None, "s") for n in range(1000)] + [
        (1, "text 1", None, "s")
    ] * 3
    rows += [(None, text, None, None) for text in [*EDGE_CASE_TEXTS, "long " * 300_000]]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "bucket", "position"
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("k"), F.array("doc_id")))

    sharded_rows = sharding.write_shards(
        docs, str(tmp_path / "out"), 8, bucket_bytes=16_000
    ).collect()

    assert Counter(tuple(row[:4]) for row in sharded_rows) == Counter(rows)
    assert all(
        row.tags == {"k": [row.doc_id]} and row.position == "mine"
        for row in sharded_rows
    )
    slots_by_shard = [
        sorted(row.slot for row in sharded_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert {len(slots) for slots in slots_by_shard} == {126, 127}
    for part_file in (tmp_path / "out").glob("shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(part_file).read()["slot"]) > 0).all()


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, [(n, "same") for n in range(3000)])

    def get_shuffled_ids(df, seed):
        sharded_rows = sharding.shuffle_into_shards(df, 3, seed).collect()
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline_ids = get_shuffled_ids(docs, 1)

    assert baseline_ids == get_shuffled_ids(docs.repartition(7), 1)
    assert abs(np.corrcoef(baseline_ids, get_shuffled_ids(docs, 2))[0, 1]) < 0.06
    assert abs(np.corrcoef(baseline_ids[1:], baseline_ids[:-1])[0, 1]) < 0.06


def test_duplicate_rows_are_assigned_to_shards_independently(spark, settings):
    settings({HOT_GROUP_ROWS: 200})
    rows = [(n, "twice", None, None) for n in range(1000)] * 2 + [
        (None, "hot", None, None)
    ] * 1000
    docs = documents(spark, rows)

    sharded_rows = sharding.shuffle_into_shards(docs, 8).collect()

    assert Counter(tuple(row[:4]) for row in sharded_rows) == Counter(rows)
    assert set(sharded_rows) == set(
        sharding.shuffle_into_shards(docs.repartition(7), 8).collect()
    )
    hot_key_counts = Counter(row.shard for row in sharded_rows if row.text == "hot")
    assert len(hot_key_counts) == 8 and max(hot_key_counts.values()) < 170
    copies_per_shard = Counter(
        (row.doc_id, row.shard) for row in sharded_rows if row.text == "twice"
    )
    assert 80 < Counter(copies_per_shard.values())[2] < 170


def test_uses_bucket_as_partition_id_without_hashing(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")

    plan = get_physical_plan(sharding.shuffle_into_shards(docs, 8))

    assert "hashpartitioning(bucket" not in plan
    assert plan.count("shufflepartitionidpassthrough") == 2


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    docs = documents(spark, [(n, "a") for n in range(count)])

    sharded_rows = sharding.write_shards(docs, str(tmp_path / "out"), 8).collect()

    assert len({row.shard for row in sharded_rows}) == count and not any(
        row.slot for row in sharded_rows
    )
