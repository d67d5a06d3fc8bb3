"""Tests for the helpers shared by corpus operators."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from docketry.llm.corpus import shingle_hashes, split_words
from tests.llm.texts import make_corpus


@pytest.mark.parametrize("width", [1, 2, 5, 8])
def test_shingles_map_one_to_one_to_hashes(spark, width):
    texts = [
        " ".join(words)
        for length in range(10)
        for words in product("ab", repeat=length)
    ]
    hashed_df = make_corpus(spark, enumerate(texts)).select(
        "text", shingle_hashes(split_words(col("text")), width)
    )
    shingle_hash_pairs = set()
    for text, hashes in hashed_df.collect():
        words = text.split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_hash_pairs.update(
            zip(
                (tuple(words[start : start + width]) for start in starts),
                hashes,
                strict=True,
            )
        )
    shingles, hashes = zip(*shingle_hash_pairs)
    assert len(set(shingles)) == len(set(hashes)) == len(shingle_hash_pairs)
