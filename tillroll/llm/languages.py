"""Per-language profiles built from histograms of character classes and common words."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import slice_batch, sanitize_text
from tillroll.llm.terms import RaggedArray, encode_texts, hash_terms
from tillroll.workspace import materialise

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "break",
    "punctuation",
    "symbol",
    "odd",
)
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 20
# Words are counted in hash buckets. Collisions are tolerable as a common word dominates its bucket.
WORD_BUCKETS = 1 << 14
# A near-duplicate cluster must exceed both two documents and this share of a language's documents.
DUPLICATE_CLUSTER_SHARE = 0.1
PROFILE_COLUMNS = (
    "lang string, documents bigint, class_shares array<double>, words array<int>,"
    " word_shares array<double>"
)

# Bucket for whitespace-delimited tokens with no letters or digits, such as separators.
_STANDALONE_SYMBOL_BUCKET = 0
# Character class shares are quantised to thousandths so medians can be read from a histogram.
_SHARE_STEPS = 1000
_MINHASH_BUCKETS = 1 << 12
# Per-language histogram layout: word buckets, share bins for each class, then MinHash buckets.
_MINHASH_OFFSET = WORD_BUCKETS + len(CHARACTER_CLASSES) * (_SHARE_STEPS + 1)
_HISTOGRAM_BINS = _MINHASH_OFFSET + _MINHASH_BUCKETS
_LANGUAGES_PER_FLUSH = 64


class LanguageProfile(NamedTuple):
    """A language's typical shares of each character class and common-word hash bucket."""

    lang: str | None
    documents: int
    class_shares: Sequence[float]
    words: Sequence[int]
    word_shares: Sequence[float]


def fit_language_profiles(
    docs: DataFrame, min_documents: int = 10, min_terms: int = 40
) -> DataFrame:
    """Return a ``LanguageProfile`` row for each ``lang`` with at least ``min_documents`` documents.

    Uses every document with at least ``min_terms`` terms and treats null as a separate language.
    The fit is robust to noisy data: class shares are medians, and each word is capped at a sixth of
    a document's weight. If a language has a near-duplicate cluster, the corpus is scanned again
    with each cluster weighted as a single document.
    """
    texts = docs.select(language_column(docs), sanitize_text().alias("text"))

    def compute_profiles(weights: np.ndarray) -> DataFrame:
        aggregate = partial(_aggregate_histograms, min_terms=min_terms, weights=weights)
        partial_histograms = texts.mapInArrow(
            aggregate, "lang string, cell int, weight double"
        )
        histograms = partial_histograms.groupBy("lang", "cell").agg(
            F.sum("weight").alias("weight")
        )
        schema = f"{PROFILE_COLUMNS}, crowds array<int>, crowd_sizes array<double>"
        return materialise(
            histograms.groupBy("lang").applyInArrow(_summarise_histogram, schema)
        )

    weights = np.ones(_MINHASH_BUCKETS)
    profiles = compute_profiles(weights)
    clusters = profiles.select(F.inline(F.arrays_zip("crowds", "crowd_sizes")))
    for bucket, cluster_size in clusters.groupBy("crowds").max("crowd_sizes").collect():
        weights[bucket] = 1 / cluster_size
    if weights.min() < 1:
        profiles = compute_profiles(weights)
    return profiles.filter(F.col("documents") >= min_documents).select(
        *LanguageProfile._fields
    )


def language_column(docs: DataFrame) -> Column:
    """Return the ``lang`` column as a string, or a null literal if it is missing."""
    return (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def histogram_inputs(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return each text's character class counts and its term and standalone symbol buckets."""
    classes = encode_texts(texts, _character_class, np.uint8)
    terms = hash_terms(texts)

    def has_class(*names: str) -> np.ndarray:
        return np.isin(CHARACTER_CLASSES, names).take(classes.values)

    token_starts = np.flatnonzero(np.diff(has_class("space", "break"), prepend=True))[
        ::2
    ]
    symbol_starts = token_starts[
        ~np.logical_or.reduceat(has_class("letter", "capital", "digit"), token_starts)
    ]
    symbol_offsets = np.searchsorted(symbol_starts, classes.offsets)
    insert_at = np.repeat(terms.offsets[:-1], np.diff(symbol_offsets))
    buckets = np.insert(
        np.maximum(terms.values & (WORD_BUCKETS - 1), 1),
        insert_at,
        _STANDALONE_SYMBOL_BUCKET,
    )
    words = RaggedArray(buckets, terms.offsets + symbol_offsets)
    return classes.histograms(len(CHARACTER_CLASSES)), words


def _character_class(character: str) -> int:
    if character.isspace():
        name = "break" if character == "\n" else "space"
    elif character.isupper():
        name = "capital"
    elif character in SYMBOLS:
        name = "symbol"
    else:
        names = {
            "L": "letter",
            "M": "letter",
            "N": "digit",
            "P": "punctuation",
            "S": "symbol",
        }
        name = names.get(unicodedata.category(character)[0], "odd")
    return CHARACTER_CLASSES.index(name)


def _aggregate_histograms(
    batches: Iterator[pa.RecordBatch], min_terms: int, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Build per-language histograms for a partition, weighting documents by MinHash bucket."""
    histograms = defaultdict(partial(np.zeros, _HISTOGRAM_BINS))

    def flush() -> Iterator[pa.RecordBatch]:
        while histograms:
            lang, histogram = histograms.popitem()
            bins = np.flatnonzero(histogram).astype(np.int32)
            lang_array = pa.repeat(pa.scalar(lang, pa.string()), len(bins))
            yield pa.record_batch(
                {"lang": lang_array, "cell": bins, "weight": histogram[bins]}
            )

    for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
        doc_ids, bins, increments = _histogram_entries(
            chunk["text"], min_terms, weights
        )
        languages = chunk["lang"].dictionary_encode(null_encoding="encode")
        lang_ids = languages.indices.to_numpy()[doc_ids]
        for lang_id, lang in enumerate(languages.dictionary.to_pylist()):
            mask = lang_ids == lang_id
            histograms[lang] += np.bincount(
                bins[mask], increments[mask], _HISTOGRAM_BINS
            )
            if len(histograms) > _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def _histogram_entries(
    texts: pa.Array, min_terms: int, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of document indices, histogram bins and weighted increments."""
    class_counts, words = histogram_inputs(texts)
    pairs, counts = np.unique(
        words.owners() * WORD_BUCKETS + words.values, return_counts=True
    )
    word_doc_ids, word_bins = np.divmod(pairs, WORD_BUCKETS)
    word_shares = np.minimum(counts / words.lengths[word_doc_ids], 1 / 6)

    class_doc_ids, class_ids = np.indices(class_counts.shape).reshape(2, -1)
    share_bins = np.rint(
        _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(int)
    class_bins = WORD_BUCKETS + class_ids * (_SHARE_STEPS + 1) + share_bins.ravel()

    minhashes = _minhash_buckets(words)
    doc_ids = np.concatenate([word_doc_ids, class_doc_ids, np.arange(len(texts))])
    bins = np.concatenate([word_bins, class_bins, _MINHASH_OFFSET + minhashes])
    increments = np.concatenate([word_shares, np.ones(class_counts.size + len(texts))])
    return (
        doc_ids,
        bins,
        increments * (weights[minhashes] * (words.lengths >= min_terms))[doc_ids],
    )


def _minhash_buckets(words: RaggedArray) -> np.ndarray:
    """Bucket each document by the MinHash of its word trigrams, so duplicates share a bucket."""
    values, doc_ids = words.values, words.owners()
    trigrams = (values[:-2] * WORD_BUCKETS + values[1:-1]) * WORD_BUCKETS + values[2:]
    same_doc = doc_ids[:-2] == doc_ids[2:]
    minhashes = np.full(len(words.lengths), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes, doc_ids[2:][same_doc], trigrams[same_doc] * 0x2545F4914F6CDD1D
    )
    return (minhashes >> 32) % _MINHASH_BUCKETS


def _summarise_histogram(cells: pa.Table) -> pa.Table:
    """Compute a language's profile and duplicate clusters from at most ``_HISTOGRAM_BINS`` rows."""
    histogram = np.bincount(
        cells["cell"].to_numpy(), cells["weight"].to_numpy(), _HISTOGRAM_BINS
    ).round(6)
    word_weights, share_counts, minhash_counts = np.split(
        histogram, [WORD_BUCKETS, _MINHASH_OFFSET]
    )
    num_docs = minhash_counts.sum()
    below_median = (
        share_counts.reshape(len(CHARACTER_CLASSES), -1).cumsum(axis=1) < num_docs / 2
    )
    ranked_words = np.argsort(-word_weights, kind="stable")
    words = np.append(
        ranked_words[ranked_words != _STANDALONE_SYMBOL_BUCKET][:COMMON_WORDS],
        _STANDALONE_SYMBOL_BUCKET,
    )
    clusters = np.flatnonzero(
        minhash_counts > max(2, DUPLICATE_CLUSTER_SHARE * num_docs)
    )
    return pa.table(
        {
            "lang": cells["lang"][:1],
            "documents": [round(num_docs)],
            "class_shares": [below_median.sum(axis=1) / _SHARE_STEPS],
            "words": [words.astype(np.int32)],
            "word_shares": [word_weights[words] / num_docs],
            "crowds": [clusters.astype(np.int32)],
            "crowd_sizes": [minhash_counts[clusters]],
        }
    )
