"""Detect documents that quote or paraphrase benchmark items using latent semantic retrieval."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import apply_batch_udf, sanitize_text, unused_name
from tillroll.llm.latent import (
    PASSAGE_TERMS,
    PassageEmbeddings,
    LatentSpace,
    split_passages,
    to_feature_indices,
    fit_space,
)
from tillroll.llm.subsequence import lcs_length
from tillroll.llm.terms import RaggedArray, hash_terms
from tillroll.operators.ordering import with_running_total
from tillroll.workspace import materialise

LEAKS_TYPE = (
    "array<struct<item_id: bigint, kind: string, cosine: double, shared: double,"
    " has_answer: boolean>>"
)
# Characters of benchmark text sent to the executors at once; larger benchmarks are split into blocks.
BLOCK_CHARACTERS = 8_000_000

# Fixed per-item overhead counted towards the block size, regardless of text length.
_ITEM_CHARACTERS = 100
_QUERIES_PER_MATMUL = 1024


class Thresholds(NamedTuple):
    """Thresholds for classifying a window of a document as a leak of a benchmark item.

    The window spans twice the item's length. It must overlap a passage whose similarity to one of
    the item's passages exceeds ``cosine``, and share at least ``terms`` terms with the item, in
    order. It is then classified as

    - a ``copy`` if the shared terms cover at least ``copy_share`` of the item;
    - a ``paraphrase`` if they cover at least ``paraphrase_share``, and at least ``answer_share`` of
      the answer, weighted by IDF, is also present;
    - an ``excerpt`` if ``excerpt_terms`` of them are consecutive in both.
    """

    cosine: float = 0.35
    terms: int = 8
    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    answer_share: float = 0.5
    excerpt_terms: int = 13


class Leak(NamedTuple):
    """An item found in a document; ``shared`` is the fraction of its terms matched in order."""

    item_id: int | None
    kind: str
    cosine: float
    shared: float
    has_answer: bool


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 128,
    thresholds: Thresholds = Thresholds(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add ``leaks``, the benchmark items found in each document, and a ``contaminated`` flag.

    The full ``text`` is split into overlapping passages, which are projected into a latent space of
    ``rank`` dimensions and compared with the items' passages by cosine similarity. Each candidate
    is then verified by longest common subsequence and checked for the answer; see ``Thresholds``.
    Documents are not shuffled, but are materialised once per additional benchmark block. For
    benchmarks with many thousands of items, a higher rank yields fewer false-positive candidates.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. If the answer is missing or
    blank, the last quarter of the text is used instead, as in a completion task.

    Null and empty texts are never flagged, and items shorter than ``thresholds.terms`` never match.
    Items are deduplicated, duplicate documents are kept, and either table may be empty. Other
    columns of ``docs`` are preserved; existing ``leaks`` and ``contaminated`` columns are replaced.
    """
    leaks_col = unused_name("leaks")
    result_df = _with_leaks(
        docs, leaks_col, benchmark, rank, thresholds, block_characters
    )
    return result_df.withColumns(
        {"leaks": F.col(leaks_col), "contaminated": F.size(leaks_col) > 0}
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 128,
    thresholds: Thresholds = Thresholds(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags and return the rest unchanged."""
    leaks_col = unused_name("leaks")
    result_df = _with_leaks(
        docs, leaks_col, benchmark, rank, thresholds, block_characters
    )
    return result_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


class ItemIndex:
    """A search index over the passage embeddings of one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, thresholds: Thresholds):
        self._thresholds = thresholds
        self._item_ids = items["item_id"].to_pylist()
        self._items = hash_terms(items["text"])
        self._answers = hash_terms(items["answer"])
        batches = list(split_passages(self._items))
        self._owners = np.concatenate([batch.text for batch in batches])

        def embed_passages(space: LatentSpace) -> PassageEmbeddings:
            return PassageEmbeddings(
                *map(np.concatenate, zip(*map(space.embed, batches)))
            )

        self._space = space.telling_apart(embed_passages(space))
        self._queries = embed_passages(self._space)

    def search(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the leaks in each text, in item order."""
        terms = hash_terms(texts)
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in sorted(self.candidates(terms).items()):
            if leak := self._verify(terms.of(text_idx), item_idx, hits):
                leaks[text_idx].append(leak)
        return leaks

    def candidates(
        self, terms: RaggedArray
    ) -> dict[tuple[int, int], list[tuple[float, int]]]:
        """Map each (text, item) index pair to the (cosine, start) of its similar passages."""
        hits_by_pair = defaultdict(list)
        for passages in split_passages(terms, stride=PASSAGE_TERMS // 2):
            for passage, query, cosine in self._similar(self._space.embed(passages)):
                hits = (
                    passages.text[passage],
                    self._owners[query],
                    cosine,
                    passages.start[passage],
                )
                for text_idx, item_idx, *hit in zip(
                    *(values.tolist() for values in hits)
                ):
                    hits_by_pair[text_idx, item_idx].append(tuple(hit))
        return hits_by_pair

    def _similar(
        self, passages: PassageEmbeddings
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passage indices, query indices and cosine scores of similar pairs.

        Even an exact copy of a short or generic item accounts for only part of a passage's weight,
        so the threshold is lowered proportionally. A passage that lies mostly outside the latent
        space has an arbitrary direction within it, so its cosine is scaled down by the ratio of its
        projected norm to the query's.
        """
        for offset in range(0, len(self._owners), _QUERIES_PER_MATMUL):
            block = slice(offset, offset + _QUERIES_PER_MATMUL)
            directions, norms, weights = (values[block] for values in self._queries)
            can_match = (
                self._items.lengths[self._owners[block]] >= self._thresholds.terms
            )
            cosines = passages.directions @ (directions.T * can_match)
            max_threshold = self._thresholds.cosine
            slopes = self._thresholds.cosine / passages.weights
            min_thresholds = np.minimum(slopes * weights.min(), max_threshold)

            flat_indices = np.flatnonzero(cosines > min_thresholds[:, None])
            passage, query = np.divmod(flat_indices, len(weights))
            thresholds = np.minimum(
                slopes.take(passage) * weights.take(query), max_threshold
            )
            cosines = cosines.take(flat_indices)
            scaled = cosines * np.minimum(
                passages.lengths.take(passage) / norms.take(query), 1
            )
            is_match = (cosines > thresholds) & (scaled > thresholds)
            yield passage[is_match], offset + query[is_match], scaled[is_match]

    def _verify(
        self, doc_terms: np.ndarray, item_idx: int, hits: list[tuple[float, int]]
    ) -> Leak | None:
        """Return the best leak, if any, in windows of twice the item length that overlap a hit."""
        thresholds = self._thresholds
        item_terms = self._items.of(item_idx).tolist()
        vocabulary = set(item_terms)
        stride = math.ceil(len(item_terms) / 2)
        starts = {
            i * stride
            for _, start in hits
            for i in range(
                max(start // stride - 3, 0), (start + PASSAGE_TERMS - 1) // stride + 1
            )
        }
        best, min_lcs = None, thresholds.terms
        for start in sorted(starts):
            window = doc_terms[start : start + 4 * stride].tolist()
            relevant = [term for term in window if term in vocabulary]
            if (
                len(relevant) < min_lcs
                or (lcs := lcs_length(item_terms, relevant)) < min_lcs
            ):
                continue
            shared = lcs / len(item_terms)
            has_answer = self._has_answer(
                doc_terms, item_idx, start, start + 4 * stride
            )
            if shared >= thresholds.copy_share:
                kind = "copy"
            elif shared >= thresholds.paraphrase_share and has_answer:
                kind = "paraphrase"
            elif _ngrams(item_terms, thresholds.excerpt_terms) & _ngrams(
                window, thresholds.excerpt_terms
            ):
                kind = "excerpt"
            else:
                continue
            best = Leak(
                self._item_ids[item_idx],
                kind,
                round(max(hits)[0], 3),
                shared,
                has_answer,
            )
            min_lcs = lcs + has_answer
            if min_lcs > len(item_terms):
                break
        return best

    def _has_answer(
        self, doc_terms: np.ndarray, item_idx: int, start: int, end: int
    ) -> bool:
        answer = self._answers.of(item_idx)
        if len(answer):
            end += len(answer) + PASSAGE_TERMS
        else:
            question = self._items.of(item_idx)
            answer = question[-math.ceil(len(question) / 4) :]
        window_terms = set(doc_terms[start:end].tolist())
        weights = self._space.idf[to_feature_indices(answer)]
        is_present = [term in window_terms for term in answer.tolist()]
        return bool(
            weights[is_present].sum() >= self._thresholds.answer_share * weights.sum()
        )


def _with_leaks(
    docs: DataFrame,
    leaks_col: str,
    benchmark: DataFrame,
    rank: int,
    thresholds: Thresholds,
    block_characters: int,
) -> DataFrame:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    )
    items = materialise(items.distinct().hint("rebalance"))
    space = fit_space(docs, items, rank)

    result_df = docs.withColumn(leaks_col, F.array().cast(LEAKS_TYPE))
    for block_idx, block in enumerate(_split_item_blocks(items, block_characters)):
        # Materialise the intermediate result so that no task holds more than one block.
        result_df = materialise(result_df) if block_idx else result_df
        leaks = apply_batch_udf(
            ItemIndex(block, space, thresholds).search, sanitize_text(), LEAKS_TYPE
        )
        result_df = result_df.withColumn(leaks_col, F.concat(leaks_col, leaks))
    return result_df


def _split_item_blocks(items: DataFrame, block_characters: int) -> Iterator[pa.Table]:
    """Yield sorted items in blocks that may exceed ``block_characters`` by less than one item."""
    size = F.length("text").cast("bigint") + F.length("answer") + _ITEM_CHARACTERS
    sort_keys = items.columns
    n_blocks = math.ceil((items.agg(F.sum(size)).first()[0] or 0) / block_characters)
    block = F.lit(0)
    if n_blocks > 1:
        items = materialise(with_running_total(items, [], sort_keys, size))
        block = F.floor((F.col("running") - 1) / block_characters)
    for block_idx in range(n_blocks):
        yield items.filter(block == block_idx).toArrow().sort_by(
            [(key, "ascending") for key in sort_keys]
        )


def _ngrams(terms: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[offset:] for offset in range(n))))
