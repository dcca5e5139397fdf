"""Quality filters that reject text whose character or word distribution matches no language."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.llm.batches import (
    apply_batch_udf,
    sanitize_text,
    unused_name,
    with_struct_fields,
)
from tillroll.llm.languages import (
    CHARACTER_CLASSES,
    COMMON_WORDS,
    PROFILE_COLUMNS,
    SYMBOLS,
    WORD_BUCKETS,
    LanguageProfile,
    fit_language_profiles,
    histogram_inputs,
    language_column,
)
from tillroll.llm.terms import RaggedArray

REPEAT_WINDOW = 5
# Number of most frequent languages whose profiles are sent to every task. The rest are joined in.
MAJOR_LANGUAGES = 100

_WHITE_SPACE = b" \t\n\v\f\r"
# Tolerance added to the divergence threshold, as a multiple of the expected sampling noise.
_CHANCE_MARGIN = 3
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, nearest_lang string,"
    " class_distance double, word_distance double"
)


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``repeat_percent`` percent in
    repeated n-grams. ``class_distance`` and ``word_distance`` are the maximum Jensen-Shannon
    distances (0 to 1) for a long document. Histograms with fewer than ``class_guard`` characters
    or ``word_guard`` terms are not checked. For larger ones, the thresholds are relaxed to allow
    for the sampling noise expected at that length.
    """

    min_words: int = 10
    repeat_percent: int = 20
    class_distance: float = 0.2
    word_distance: float = 0.28
    class_guard: int = 50
    word_guard: int = 40


def assess_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances to the nearest language and pass/fail flags for each full ``text``.

    Counts come from ``compute_base_counts``; ``limits`` determines ``base_failed`` and ``kept``.
    ``profiles`` defaults to ``languages.fit_language_profiles(docs)``. Texts in a rare language
    are compared with that language's profile. All others use the nearest of the top
    ``MAJOR_LANGUAGES`` profiles, which tolerates an incorrect or null ``lang``. Texts labelled
    with a language that has no profile are checked against the base rules only.

    Null and empty texts have no words and fail. A distance is null if its histogram is below the
    minimum size. Rows are assessed independently, so duplicate rows and empty inputs need no
    special handling. Existing columns are preserved unless an output column has the same name.
    """
    temp_col = unused_name("assessment")
    return with_struct_fields(
        _with_assessment(docs, temp_col, profiles, limits), F.col(temp_col)
    ).drop(temp_col)


def filter_by_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their original columns."""
    temp_col = unused_name("assessment")
    return (
        _with_assessment(docs, temp_col, profiles, limits)
        .filter(F.col(temp_col)["kept"])
        .drop(temp_col)
    )


def compute_base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Count words (split on ASCII whitespace), code points in words, ``SYMBOLS``, duplicate
    non-blank lines, and words covered by repeated n-grams of length ``REPEAT_WINDOW``.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, _WHITE_SPACE)),
        len(data) - len(data.translate(None, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def jensen_shannon(counts: np.ndarray, reference: Sequence[float]) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of ``counts`` to ``reference``."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ref_probs = np.asarray(reference) / max(sum(reference), 1e-12)
    divergence = (
        _entropy((probs + ref_probs) / 2) - (_entropy(probs) + _entropy(ref_probs)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) > len(words) - REPEAT_WINDOW:
        return 0
    n_repeated = last_end = 0
    for end, ngram in enumerate(iter_ngrams(), start=REPEAT_WINDOW):
        if ngram_counts[ngram] > 1:
            n_repeated = n_repeated + min(REPEAT_WINDOW, end - last_end)
            last_end = end
    return n_repeated


def _with_assessment(
    docs: DataFrame,
    output_col: str,
    profiles: DataFrame | None,
    limits: QualityThresholds,
) -> DataFrame:
    profiles = fit_language_profiles(docs) if profiles is None else profiles
    sorted_profiles = profiles.orderBy(F.isnull("lang"), F.desc("documents"), "lang")
    major = [LanguageProfile(*row) for row in sorted_profiles.take(MAJOR_LANGUAGES)]
    labelled = [profile for profile in major if profile.lang is not None]

    if len(labelled) < MAJOR_LANGUAGES:
        docs = docs.withColumn(
            output_col, F.lit(None).cast(DataType.fromDDL(PROFILE_COLUMNS))
        )
    else:
        rare_profiles = profiles.filter(
            ~F.col("lang").isin([profile.lang for profile in labelled])
        )
        profile_lookup = rare_profiles.select(F.struct("*").alias(output_col))
        docs = docs.join(
            profile_lookup, language_column(docs) == F.col(output_col)["lang"], "left"
        )

    # Texts with no detected language are often junk, so their profile is only used as a fallback.
    assess = partial(_assess_batch, major=labelled or major, limits=limits)
    udf_input = F.struct(
        language_column(docs),
        sanitize_text().alias("text"),
        F.col(output_col).alias("own"),
    )
    return docs.withColumn(
        output_col, apply_batch_udf(assess, udf_input, _ASSESSMENT_SCHEMA)
    )


def _assess_batch(
    rows: pa.StructArray, major: Sequence[LanguageProfile], limits: QualityThresholds
) -> list[tuple]:
    texts = rows.field("text")
    major_langs = {profile.lang for profile in major}
    # Texts with a major or null language are compared as a single group.
    indices_by_lang = defaultdict(list)
    for index, lang in enumerate(rows.field("lang").to_pylist()):
        indices_by_lang[None if lang in major_langs else lang].append(index)

    assessments = [None] * len(rows)
    for lang, indices in indices_by_lang.items():
        rare_profile = rows.field("own")[indices[0]].as_py()
        profiles = (
            major
            if lang is None
            else [LanguageProfile(**rare_profile)] if rare_profile else []
        )
        comparisons = _compare_to_profiles(texts.take(indices), profiles, limits)
        for index, (within_limits, *distances) in zip(indices, comparisons):
            n_words, *_, n_repeated = counts = compute_base_counts(texts[index].as_py())
            failed = (
                n_words < limits.min_words
                or 100 * n_repeated > limits.repeat_percent * n_words
            )
            assessments[index] = (
                *counts,
                failed,
                within_limits and not failed,
                *distances,
            )
    return assessments


def _compare_to_profiles(
    texts: pa.Array, profiles: Sequence[LanguageProfile], limits: QualityThresholds
) -> list[tuple]:
    """Return ``(within_limits, nearest_lang, class_distance, word_distance)`` for each text."""
    if not profiles:
        return [(True, None, None, None)] * len(texts)
    class_counts, words = histogram_inputs(texts)
    vocab = np.unique([profile.words for profile in profiles])
    vocab_index = np.full(WORD_BUCKETS, len(vocab))
    vocab_index[vocab] = np.arange(len(vocab))
    word_counts = RaggedArray(vocab_index[words.values], words.offsets).histograms(
        len(vocab) + 1
    )

    distances = np.empty((len(profiles), 2, len(texts)))
    for index, profile in enumerate(profiles):
        counts = word_counts[:, vocab_index[profile.words]]
        counts_with_oov = np.column_stack([counts, words.lengths - counts.sum(axis=1)])
        ref_probs = [*profile.word_shares, max(1 - sum(profile.word_shares), 0)]
        distances[index, 0] = jensen_shannon(class_counts, profile.class_shares)
        distances[index, 1] = jensen_shannon(counts_with_oov, ref_probs)
    nearest_indices = (distances**2).sum(axis=1).argmin(axis=0)
    nearest_distances = distances[nearest_indices, :, np.arange(len(texts))]

    # The expected divergence of n samples over k bins is about (k - 1) / (8 n ln 2). Characters in
    # a word are correlated, so both histograms use n = max(terms, characters / 8).
    n_bins = np.array([len(CHARACTER_CLASSES), COMMON_WORDS + 2])
    noise = (n_bins - 1) / (
        8 * math.log(2) * np.maximum(words.lengths, class_counts.sum(1) / 8)[:, None]
    )
    max_divergence = (
        np.square([limits.class_distance, limits.word_distance])
        + _CHANCE_MARGIN * noise
    )
    sample_sizes = np.column_stack([class_counts.sum(axis=1) - 1, words.lengths])
    too_short = sample_sizes < [limits.class_guard, limits.word_guard]
    within_limits = (too_short | (nearest_distances**2 <= max_divergence)).all(axis=1)
    reported_distances = np.where(too_short, None, nearest_distances.round(6)).tolist()
    return [
        (bool(passed), None if pair == [None, None] else profiles[index].lang, *pair)
        for passed, index, pair in zip(
            within_limits, nearest_indices, reported_distances
        )
    ]
