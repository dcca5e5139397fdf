"""Toxicity severity scoring, using ordinal regression on word and word-stem features."""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import apply_batch_udf, sanitize_text, with_struct_fields
from tillroll.llm.ordinal import SparseFeatures, fit, level_probabilities
from tillroll.llm.terms import hash_terms_and_stems
from tillroll.workspace import materialise

log = logging.getLogger(__name__)

# Word prefixes of these lengths are also features, so the model generalises across inflections.
STEM_LENGTHS = (4, 6)

# Smoothing term added to the text length, so a single word cannot dominate a very short text.
_LENGTH_PRIOR = 50
# Minimum score test statistic, in standard errors, for a word to be a candidate feature.
_MIN_TEST_SCORE = 2.5
_FEATURE_BITS = 31
_SKETCH_WORDS = 6
_FEATURES_TYPE = "array<struct<feature: int, value: float>>"
_SCORE_TYPE = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean,"
    " grade_probabilities array<double>"
)


class SeverityModel(NamedTuple):
    """Sorted hashed ``features``, their ``weights``, and the thresholds between ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(self, texts: pa.Array) -> list[tuple]:
        """Return one tuple per text, with values for the columns that ``score_toxicity`` adds."""
        row_indices, features, values = _extract_word_features(texts)
        col_indices = np.searchsorted(self.features, features)
        in_vocab = np.append(self.features, -1)[col_indices] == features
        matrix = SparseFeatures(
            row_indices[in_vocab],
            col_indices[in_vocab],
            values[in_vocab],
            len(self.features),
        )
        probs = level_probabilities(
            matrix.scores(self.weights, len(texts)), self.thresholds
        )
        median = self.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)]
        results = (
            probs @ self.grades,
            median,
            probs @ (self.grades > 0),
            median > 0,
            probs,
        )
        return list(zip(*(values.tolist() for values in results)))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_examples: int = 50_000,
    max_features: int = 50_000,
    max_entries: int = 5_000_000,
    penalty: float = 0.3,
    split_binary: bool = True,
) -> SeverityModel:
    """Fit a model that predicts the integer ``grade_col`` of ``labels`` (0 is harmless) from text.

    Training runs in a single process, so its input has three limits: ``max_examples`` labelled ids
    sampled by hash, the ``max_features`` words and stems most associated with the grade, and only
    as many of those as fit in ``max_entries`` non-zero matrix entries. The least significant
    features get the full L1 ``penalty`` and the most significant almost none, so that synonyms do
    not suppress each other.

    With ``split_binary``, binary labels are refined: an initial fit identifies the abusive words,
    and toxic examples that score above the toxic median on them are relabelled as grade 2.

    Labels with a null id or grade, or no matching document, are ignored. Duplicate ids use the
    maximum grade and the minimum text. Texts are deduplicated within each grade. If fewer than two
    grades remain, a warning is logged and the model always predicts the remaining grade, or zero.
    """
    sample = _sample_and_featurise(docs, labels, grade_col, max_examples)
    label_table = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    doc_ids, targets = (column.to_numpy() for column in label_table.columns)
    grades, levels = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        log.warning(
            "The labels have fewer than two grades, so every text gets the same"
        )
        return SeverityModel(
            np.zeros(0, int), np.zeros(0), np.append(grades, 0)[:1], np.zeros(0)
        )

    entries = sample.select("doc_id", "grade", F.inline("features"))
    selected = _select_features(entries, targets, max_features, max_entries)
    features = selected["feature"].to_numpy()
    penalties = penalty * (_MIN_TEST_SCORE / selected["clarity"].to_numpy()) ** 4
    selected_df = docs.sparkSession.createDataFrame(selected.select(["feature"]))
    matrix = entries.join(F.broadcast(selected_df), "feature", "left_semi").toArrow()
    matrix = matrix.sort_by([("doc_id", "ascending"), ("feature", "ascending")])
    examples = SparseFeatures(
        np.searchsorted(doc_ids, matrix["doc_id"].to_numpy()),
        np.searchsorted(features, matrix["feature"].to_numpy()),
        matrix["value"].to_numpy(),
        len(features),
    )
    weights, thresholds = fit(examples, levels, penalties)
    if split_binary and grades.tolist() == [0, 1]:
        abuse_scores = examples.scores(np.maximum(weights, 0), len(doc_ids))
        refined_targets = targets * (
            1 + (abuse_scores > np.median(abuse_scores[targets == 1]))
        )
        grades, levels = np.unique(refined_targets, return_inverse=True)
        weights, thresholds = fit(examples, levels, penalties)
    return SeverityModel(
        features[weights != 0], weights[weights != 0], grades, thresholds
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each full ``text``, adding ``expected_severity``, the median ``grade``,
    ``toxic_probability``, a ``toxic`` flag (grade above zero) and ``grade_probabilities``.

    Null and empty texts score the same as a text with no known words. Rows are scored independently
    without a shuffle, so duplicate rows and empty inputs need no special handling. Existing columns
    are preserved unless they share a name with an output column.
    """
    return with_struct_fields(
        docs, apply_batch_udf(model.score, sanitize_text(), _SCORE_TYPE)
    )


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, hashes and sqrt(percent frequency) of each text's words and stems."""
    terms, *stems = hash_terms_and_stems(texts, STEM_LENGTHS)
    mask = (1 << _FEATURE_BITS) - 1
    keys = [
        hashes.owners() << _FEATURE_BITS | hashes.values & mask
        for hashes in (terms, *stems)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices = keys >> _FEATURE_BITS
    values = np.sqrt(100 * counts / (terms.lengths[row_indices] + _LENGTH_PRIOR))
    return row_indices, (keys & mask).astype(np.int32), values.astype(np.float32)


def _build_feature_arrays(texts: pa.Array) -> pa.Array:
    row_indices, *entries = _extract_word_features(texts)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["feature", "value"])
    )


def _sample_and_featurise(
    docs: DataFrame, labels: DataFrame, grade_col: str, sample_size: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", F.col(grade_col).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    features = apply_batch_udf(_build_feature_arrays, F.col("text"), _FEATURES_TYPE)
    sample = materialise(
        deduplicated.select("doc_id", "grade", features.alias("features"))
    )

    # Features are sorted by hash, so the first few form a MinHash sketch for deduplication.
    sketch = F.slice("features.feature", 1, _SKETCH_WORDS)
    by_sketch = sample.groupBy(
        "grade", sketch, F.when(F.size(sketch) == 0, F.col("doc_id"))
    )
    canonical_ids = by_sketch.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return sample.join(F.broadcast(materialise(canonical_ids)), "doc_id", "left_semi")


def _select_features(
    entries: DataFrame, grades: np.ndarray, max_features: int, max_entries: int
) -> pa.Table:
    """Return the top features, sorted by hash, with their highest test statistic as ``clarity``."""
    value = F.col("value")

    def score_test(grade: int) -> Column:
        rate = float((grades > grade).mean())
        residual = (F.col("grade") > grade).cast("int") - rate
        return F.abs(F.sum(value * residual)) / F.sqrt(
            F.sum(value * value) * rate * (1 - rate)
        )

    max_statistic = F.array_max(
        F.array(*map(score_test, np.unique(grades)[:-1].tolist()))
    )
    top_features = (
        entries.groupBy("feature")
        .agg(F.count("*").alias("texts"), F.round(max_statistic, 4).alias("clarity"))
        .filter((F.col("texts") > 1) & (F.col("clarity") >= _MIN_TEST_SCORE))
        .orderBy(F.desc("clarity"), "feature")
        .limit(max_features)
        .toArrow()
    )
    within_limit = np.cumsum(top_features["texts"].to_numpy()) <= max_entries
    return top_features.filter(within_limit).sort_by("feature")
