"""Test term hashing, longest common subsequences, URL keys and batching against reference results."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import make_df
from tillroll.llm import batches, subsequence
from tillroll.llm.terms import hash_terms
from tillroll.llm.urls import sort_key

sequences = st.lists(st.integers(0, 4), max_size=25)


def reference_lcs_length(first, second) -> int:
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row = row[:]
        for j, b in enumerate(second):
            row[j + 1] = prev_row[j] + 1 if a == b else max(row[j], prev_row[j + 1])
    return row[-1]


@settings(deadline=None)
@given(sequences, sequences, st.sampled_from([3, 4096]))
def test_lcs_is_common_subsequence_of_maximum_length(first, second, strip_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(subsequence, "_STRIP", strip_size)
        length = subsequence.lcs_length(first, second)
        positions = subsequence.lcs_positions(first, second)
    assert length == len(positions) == reference_lcs_length(first, second)
    remaining = iter(second)
    assert positions == sorted(set(positions)) and all(
        first[i] in remaining for i in positions
    )


@settings(deadline=None)
@given(st.lists(st.text("abAB1éÉ ,.\n—漢字", max_size=20), max_size=5))
def test_term_hashes_are_consistent_and_collision_free(texts):
    terms = hash_terms(pa.array(texts, pa.string()))
    words = [re.findall("[漢字]|[ab1é]+", text.lower()) for text in texts]
    assert terms.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), terms.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({term_hash for _, term_hash in pairs})
    )


def test_batch_slices_respect_size_limit_and_preserve_data():
    texts = ["x" * size for size in (10, 3 * batches.MAX_SLICE_BYTES, *[50_000] * 40)]
    chunks = list(batches.slice_batch(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(
        chunk.nbytes <= batches.MAX_SLICE_BYTES or len(chunk) == 1 for chunk in chunks
    )


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    (text,) = invalid_df.select(
        batches.apply_scalar_udf(str, batches.sanitize_text(), "string")
    ).first()
    assert text == "a\N{REPLACEMENT CHARACTER}b"


def test_url_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://Blog.Example.com/A/b?q=1#top": "com,example,blog)/A/b?q=1",
        "http://ann:pw@www.example.com:80": "com,example)/",
        "http://example.com.:8080?x": "com,example):8080/?x",
        "example.org/a b\n": "org,example)/a%20b%20",
        "http://[::1]/": "[::1])/",
        None: ")/",
    }
    urls_df = make_df(spark, zip(expected_keys), "url string")
    assert (
        dict(urls_df.select("url", sort_key(F.col("url"))).collect()) == expected_keys
    )


def test_term_hashing_caches_powers_and_handles_large_texts(monkeypatch):
    words = pa.array(["plain words"])
    expected = hash_terms(words).values.tolist()
    assert (
        hash_terms(pa.array([" " * 600_000 + "plain words"])).values.tolist()
        == expected
    )
    monkeypatch.setattr(
        "numpy.cumprod", lambda _: pytest.fail("The powers were worked out again")
    )
    assert hash_terms(words).values.tolist() == expected
