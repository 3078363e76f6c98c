import zlib
from collections import Counter, defaultdict

import pytest

from spokewise.errors import InputError
from spokewise.llm import queries, sharding
from spokewise.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_rows,
    generate_text,
    table,
)


def shard_sizes(rows):
    """Assert that each shard's slots are contiguous from 0 and return the bytes per shard."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def assert_balanced(rows, num_shards):
    sizes = shard_sizes(rows)
    target_size = sizes.total() / num_shards
    tolerance = max(0.002 * target_size, max(row.size for row in rows))
    assert sorted(sizes) == list(range(num_shards))
    assert all(abs(size - target_size) <= tolerance for size in sizes.values())


def test_sample_is_sharded_evenly_with_one_shuffle(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = result_df.collect()
    assert_balanced(rows, 16)
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in table(sample_dir, "documents", "doc_id", "text")
    )


def test_duplicates_are_split_only_to_avoid_oversized_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MIN_TASK_BYTES", 1)
    texts = (
        [generate_text(0, 10)] * 700
        + [generate_text(seed, 10) for seed in range(1, 150)] * 2
        + [generate_text(0, 90)]
    )
    rows = shard_by_bytes(corpus(spark, enumerate(texts)), 3).collect()
    assert_balanced(rows, 3)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[0]]


def test_writes_balanced_sorted_shards_for_skewed_key(spark, tmp_path):
    ids = [-(2**63), *range(200), *(3**power for power in range(6, 39)), 2**63 - 1]
    docs_df = corpus(spark, [(doc_id, "same") for doc_id in ids]).select(
        "doc_id", "text"
    )
    rows = (
        write_shards(shard_by_bytes(docs_df, 5, key="doc_id"), tmp_path)
        .read("shards")
        .collect()
    )
    assert_balanced(rows, 5)
    assert [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == ids


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = shard_by_bytes(corpus(spark, make_edge_case_rows()), 16).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert set(shard_sizes(rows)) <= set(range(16))
    assert_extra_columns_preserved(rows, "size", "shard", "slot")


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_by_bytes(corpus(spark, []), 4).collect() == []
    with pytest.raises(InputError):
        shard_by_bytes(corpus(spark, []), 0)
