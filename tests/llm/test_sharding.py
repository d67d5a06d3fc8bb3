"""Test shard boundaries against an exhaustive search."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

from docketry.llm import sharding
from docketry.llm.sharding import assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, prose
from tests.support import collect_tuples


def get_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 16


def test_minimizes_max_shard_size_over_contiguous_partitions(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ZOOM_BITS", 3)
    rng = random.Random(0)
    texts = [prose(seed, rng.randrange(1, 60)) for seed in range(90)]
    rows = list(enumerate(texts + texts[:10]))
    size_by_hash = Counter()
    for _, text in rows:
        size_by_hash[hashlib.md5(text.encode()).digest()] += get_size_bytes(text)
    sizes = [size for _, size in sorted(size_by_hash.items())]

    @cache
    def minimize_max_size(start: int, n_shards: int) -> int:
        if n_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), minimize_max_size(end, n_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    assignments_pdf = assign_shards(make_corpus(spark, rows), 7).toPandas()
    assert sorted(set(assignments_pdf.shard)) == list(range(7))
    assert assignments_pdf.groupby("shard")["size"].sum().max() == minimize_max_size(
        0, 7
    )


def test_assigns_every_row_a_slot_and_colocates_duplicate_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id if doc_id % 3 else 0, 20)) for doc_id in range(60)),
    ]
    assignments = assign_shards(make_corpus(spark, rows), 5).collect()
    assert Counter((row.doc_id, row.size) for row in assignments) == Counter(
        (doc_id, get_size_bytes(text)) for doc_id, text in rows
    )
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    text_by_id = dict(rows)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text_by_id[row.doc_id] or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    write_shards(docs_df, str(tmp_path / "shards"), 40)
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "document.*"
    ) == collect_tuples(docs_df)


def test_empty_corpus_produces_no_shards(spark):
    assert assign_shards(make_corpus(spark, []), 3).isEmpty()
