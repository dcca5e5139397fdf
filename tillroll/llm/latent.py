"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillroll.llm.batches import slice_batch, sanitize_text
from tillroll.llm.terms import RaggedArray, hash_terms
from tillroll.session import fixed_partitions

PASSAGE_TERMS = 32
# Terms are hashed to this many features, which bounds matrix sizes regardless of corpus size.
FEATURES = 1 << 16

_PASSAGES_PER_CHUNK = 8192
# Number of dense rows gathered at a time, chosen to fit in the CPU cache.
_ROWS_PER_GATHER = 2048
_OVERSAMPLING = 8
_MAX_SHRINK_FACTOR = 3
# Per-partition sums are split into this many stripes, which are reduced in parallel.
_STRIPES = 256


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self) -> SparseMatrix:
        order = np.argsort(self.columns.astype(np.uint16), kind="stable")
        return SparseMatrix(self.columns[order], self.rows[order], self.values[order])

    def add_product(self, dense: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Add ``self @ dense`` to ``total`` in place, batching rows with the same entry count."""
        starts = _run_starts(self.rows)
        lengths = np.diff(starts, append=len(self.rows))
        for length in np.flatnonzero(np.bincount(lengths)).tolist():
            group_starts = starts[lengths == length]
            batch_size = max(_ROWS_PER_GATHER // length, 1)
            entries = group_starts[:, None] + np.arange(length)
            columns = self.columns.take(entries)
            values = self.values.take(entries)[:, None]
            sums = np.empty((len(group_starts), 1, dense.shape[1]), total.dtype)
            for offset in range(0, len(group_starts), batch_size):
                batch = slice(offset, offset + batch_size)
                np.matmul(
                    values[batch], dense.take(columns[batch], axis=0), out=sums[batch]
                )
            total[self.rows.take(group_starts)] += sums[:, 0]
        return total


class Passages(NamedTuple):
    """Term windows, each with a source ``text`` index, ``start`` offset and feature ``counts``."""

    text: np.ndarray
    start: np.ndarray
    counts: SparseMatrix


class PassageEmbeddings(NamedTuple):
    """Embeddings as unit ``directions`` and ``lengths``, with the TF-IDF norms in ``weights``."""

    directions: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray


class LatentSpace(NamedTuple):
    """A projection ``basis``, with each feature's ``idf`` and ``basis_row`` (-1 if absent)."""

    idf: np.ndarray
    basis_row: np.ndarray
    basis: np.ndarray

    def weigh(self, passages: Passages) -> tuple[SparseMatrix, np.ndarray]:
        """Return L2-normalised TF-IDF vectors limited to basis features, and the original norms."""
        rows, features, counts = passages.counts
        weights = self.idf.take(features)
        repeated = np.flatnonzero(counts > 1)
        weights[repeated] *= 1 + np.log(counts.take(repeated), dtype=np.float32)
        squared_norms = np.add.reduceat(
            (weights**2).astype(np.float64), _run_starts(rows)
        )
        norms = np.sqrt(squared_norms).astype(np.float32)
        columns = self.basis_row.take(features)
        in_basis = np.flatnonzero(columns >= 0)
        rows = rows.take(in_basis)
        return (
            SparseMatrix(
                rows, columns.take(in_basis), weights.take(in_basis) / norms.take(rows)
            ),
            norms,
        )

    def embed(self, passages: Passages) -> PassageEmbeddings:
        """Project the passages into this latent space."""
        tfidf, tfidf_norms = self.weigh(passages)
        vectors = self._project(tfidf, len(passages.text))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        vectors /= np.maximum(norms, 1e-20)[:, None]
        return PassageEmbeddings(vectors, norms, tfidf_norms)

    def telling_apart(self, queries: PassageEmbeddings) -> LatentSpace:
        """Return a space that downweights directions common to many ``queries``, such as language.

        Standard whitening by singular values would do this too, but would also suppress a passage
        just because it is heavily duplicated in the corpus.
        """
        vectors = queries.directions * queries.lengths[:, None]
        eigvals, eigvecs = np.linalg.eigh(
            vectors.T @ vectors + np.eye(vectors.shape[1])
        )
        eigvals = np.minimum(eigvals, _MAX_SHRINK_FACTOR**2 * np.median(eigvals))
        return self._replace(
            basis=(self.basis @ (eigvecs / np.sqrt(eigvals))).astype(np.float32)
        )

    def add_gram_product(self, passages: Passages, total: np.ndarray) -> None:
        """Add ``A.T @ A @ basis`` to ``total``, where ``A`` holds the passages' TF-IDF vectors."""
        tfidf, _ = self.weigh(passages)
        tfidf.transposed().add_product(self._project(tfidf, len(passages.text)), total)

    def _project(self, tfidf: SparseMatrix, num_rows: int) -> np.ndarray:
        return tfidf.add_product(
            self.basis, np.zeros((num_rows, self.basis.shape[1]), np.float32)
        )


def to_feature_indices(terms: np.ndarray) -> np.ndarray:
    """Map term hashes to feature indices."""
    return (terms & (FEATURES - 1)).astype(np.int32)


def split_passages(
    terms: RaggedArray, stride: int = PASSAGE_TERMS
) -> Iterator[Passages]:
    """Yield one or more chunks of passages covering each text, its last passage end-aligned."""
    last_start = np.maximum(terms.lengths - PASSAGE_TERMS, 0)
    passage_counts = np.where(terms.lengths > 0, -(-last_start // stride) + 1, 0)
    doc_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
    passage_ids = (
        np.arange(len(doc_ids)) - (np.cumsum(passage_counts) - passage_counts)[doc_ids]
    )
    starts = np.minimum(passage_ids * stride, last_start[doc_ids])
    padded = np.pad(to_feature_indices(terms.values), (0, PASSAGE_TERMS))
    windows = sliding_window_view(padded, PASSAGE_TERMS)

    for offset in range(0, max(len(doc_ids), 1), _PASSAGES_PER_CHUNK):
        chunk_docs, chunk_starts = (
            values[offset : offset + _PASSAGES_PER_CHUNK]
            for values in (doc_ids, starts)
        )
        features = windows[terms.offsets[chunk_docs] + chunk_starts]
        lengths = terms.lengths[chunk_docs]
        short_rows = np.flatnonzero(lengths < PASSAGE_TERMS)
        in_bounds = np.arange(PASSAGE_TERMS) < lengths[short_rows, None]
        features[short_rows] = np.where(in_bounds, features[short_rows], -1)
        features.sort(axis=1)
        runs = _run_starts(features.ravel(), every=PASSAGE_TERMS)
        counts = np.diff(runs, append=features.size)
        feature_ids = features.take(runs)
        if len(short_rows):
            is_valid = feature_ids >= 0
            runs = runs[is_valid]
            feature_ids = feature_ids[is_valid]
            counts = counts[is_valid]
        yield Passages(
            chunk_docs,
            chunk_starts,
            SparseMatrix(runs // PASSAGE_TERMS, feature_ids, counts),
        )


def _run_starts(values: np.ndarray, every: int | None = None) -> np.ndarray:
    """Return the start of each run of equal values, also splitting at multiples of ``every``."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    if every:
        is_start[::every] = True
    return np.flatnonzero(is_start)


def fit_space(
    corpus: DataFrame, queries: DataFrame, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit the top ``rank`` singular vectors of all passages in both inputs' ``text`` columns.

    The queries get the same total weight as the corpus so that their rare terms are represented.
    Only features present in the queries are kept, since no others affect similarity to a query.

    Uses the single-pass Nystrom variant of randomised SVD (Halko, Martinsson and Tropp, "Finding
    structure with randomness", 2011). Executors multiply a random test matrix by ``A.T @ A``, first
    over the queries alone as a cheap power iteration, then over both inputs. The driver only holds
    matrices of at most ``FEATURES`` rows. The corpus is scanned twice and never shuffled.
    """
    corpus_counts, query_counts = (
        _sum_over_passages(texts, _count_features, np.zeros(FEATURES + 1, np.int64))
        for texts in (corpus, queries)
    )
    # Terms that are rare in the queries keep a high IDF even if heavily duplicated in the corpus.
    idf = np.maximum(_idf(corpus_counts + query_counts), _idf(query_counts))
    in_queries = query_counts[:FEATURES] > 0
    basis_row = np.where(in_queries, np.cumsum(in_queries) - 1, -1)
    if not in_queries.any():
        return LatentSpace(idf, basis_row, np.zeros((0, 1), np.float32))

    def mean_gram_product(
        texts: DataFrame, counts: np.ndarray, test_matrix: np.ndarray
    ) -> np.ndarray:
        space = LatentSpace(
            idf, basis_row, np.ascontiguousarray(test_matrix, np.float32)
        )
        total = _sum_over_passages(
            texts, space.add_gram_product, np.zeros_like(space.basis)
        )
        return total.astype(np.float64) / max(counts[FEATURES], 1)

    gaussian = np.random.default_rng(seed).standard_normal(
        (in_queries.sum(), rank + _OVERSAMPLING)
    )
    test_matrix = np.linalg.qr(
        mean_gram_product(queries, query_counts, gaussian) + 1e-6 * gaussian
    ).Q
    sketch = mean_gram_product(queries, query_counts, test_matrix) + mean_gram_product(
        corpus, corpus_counts, test_matrix
    )

    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigvals > 1e-5 * eigvals.max()
    factor = sketch @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]))
    basis = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
    return LatentSpace(idf, basis_row, np.ascontiguousarray(basis, np.float32))


def _idf(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[FEATURES] + 2) / (counts[:FEATURES] + 1)).astype(np.float32)


def _count_features(passages: Passages, total: np.ndarray) -> None:
    """Add per-feature passage counts to ``total``, whose last element counts all passages."""
    total[:FEATURES] += np.bincount(passages.counts.columns, minlength=FEATURES)
    total[FEATURES] += len(passages.text)


def _sum_over_passages(
    texts: DataFrame,
    accumulate: Callable[[Passages, np.ndarray], None],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Aggregate all passages with ``accumulate``, shuffling only the per-partition sums."""
    shape, dtype = zero_value.shape, zero_value.dtype

    def to_record_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array(
            [stripe.tobytes() for stripe in stripes.values()], pa.binary()
        )
        return pa.record_batch(
            {"stripe": pa.array(list(stripes), pa.int32()), "values": values}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in slice_batch(batch.column(0)):
                for passages in split_passages(hash_terms(chunk)):
                    accumulate(passages, total)
        if total.any():
            yield to_record_batch(
                dict(enumerate(np.array_split(total.ravel(), _STRIPES)))
            )

    def sum_by_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for stripe, values in zip(*batch.to_pydict().values()):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(values, dtype)
        yield to_record_batch(totals)

    schema = "stripe int, values binary"
    stripes = (
        texts.select(sanitize_text())
        .coalesce(4 * fixed_partitions(texts.sparkSession))
        .mapInArrow(sum_partition, schema)
        .repartition("stripe")
        .mapInArrow(sum_by_stripe, schema)
        .collect()
    )
    buffer = b"".join(values for _, values in sorted(stripes))
    return np.frombuffer(buffer, dtype).reshape(shape) if stripes else zero_value
