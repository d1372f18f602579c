"""Document fingerprinting with closed syncmers (Edgar, PeerJ, 2021).

A k-mer (a substring of k characters) is an anchor if its minimum-hash s-mer is its first or last.
Selection depends only on the k-mer itself, so a passage has the same anchors in any document and at
any position. Anchor density is about 2 / (k - s + 1), and every passage of 2k - s - 1 characters
contains at least one anchor.

A fingerprint is the anchors serialized in text order, each as a 32-bit position and a 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_column, map_texts
from geomarts.llm.hashing import GOLDEN_RATIO_64, to_code_points, mix64, rolling_hashes

ANCHOR = np.dtype([("position", "<u4"), ("hash", "<u8")])

_SPAN_SCHEMA = "struct<start:long,other_start:long,length:long>"
_MATCH_SCHEMA = (
    f"struct<fingerprint:binary,likeness:double,spans:array<{_SPAN_SCHEMA}>>"
)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _salt_by_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with its occurrence index so that repeated anchors are matched in order."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    occurrence = np.arange(len(order)) - np.searchsorted(sorted_hashes, sorted_hashes)
    salted = np.empty_like(sorted_hashes)
    salted[order] = sorted_hashes + occurrence.astype(np.uint64) * GOLDEN_RATIO_64
    return salted


@dataclass(frozen=True)
class Syncmers:
    """Builds and compares fingerprints using k-mers of `k` and s-mers of `s` code points."""

    k: int = 21
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("the inner length s must be positive and less than k")

    def anchors(self, text: str) -> np.ndarray:
        """Return the text's anchors. Non-empty text with no closed syncmer is a single anchor."""
        smers = rolling_hashes(to_code_points(text), self.s)
        last_offset = self.k - self.s
        minima = _sliding_minimum(smers, last_offset + 1)
        starts = np.flatnonzero(
            (minima == smers[: len(minima)]) | (minima == smers[last_offset:])
        )
        if text and not len(starts):
            return np.array([(0, xxhash.xxh64_intdigest(text.encode()))], ANCHOR)

        hashes = mix64(smers[starts + last_offset])
        for offset in range(0, last_offset, self.s):
            hashes = mix64(hashes + smers[starts + offset])
        anchors = np.empty(len(starts), ANCHOR)
        anchors["position"], anchors["hash"] = starts, hashes
        return anchors

    def match(self, left: np.ndarray, right: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the multiset Jaccard similarity of two fingerprints and their matching spans.

        A span is (left start, right start, length): a run of adjacent or overlapping shared anchors
        with the same offset between the texts. Two empty fingerprints have similarity 1.
        """
        _, left_idx, right_idx = np.intersect1d(
            _salt_by_occurrence(left["hash"]),
            _salt_by_occurrence(right["hash"]),
            True,
            return_indices=True,
        )
        union_size = len(left) + len(right) - len(left_idx)
        if not len(left_idx):
            return float(not union_size), np.empty((0, 3), np.int64)

        starts = left["position"][left_idx].astype(np.int64)
        offsets = right["position"][right_idx] - starts
        order = np.lexsort((starts, offsets))
        starts, offsets = starts[order], offsets[order]
        breaks = np.flatnonzero(
            (offsets[1:] != offsets[:-1]) | (starts[1:] - starts[:-1] > self.k)
        )
        first = np.append(0, breaks + 1)
        last = np.append(breaks, len(starts) - 1)
        spans = [
            starts[first],
            (starts + offsets)[first],
            starts[last] - starts[first] + self.k,
        ]
        return len(left_idx) / union_size, np.transpose(spans)[np.argsort(spans[0])]


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add an `anchors` column with the `position` and `hash` of each anchor in the full text.

    Exploding the array gives an inverted index of passages. Null or empty text has no anchors. Rows
    are processed independently and keep their other columns; an existing `anchors` is overwritten.
    """

    def extract_anchors(text: str) -> list[tuple[int, int]]:
        anchors = syncmers.anchors(text)
        return list(
            zip(anchors["position"].tolist(), anchors["hash"].astype(np.int64).tolist())
        )

    return docs.withColumn(
        "anchors",
        map_texts(text_col, extract_anchors, "array<struct<position:long,hash:long>>"),
    )


def compare_texts(
    df: DataFrame, text_col: str, other_cols: list[str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add the `fingerprint` of `text_col` and its `matches` against `other_cols` in the same row.

    `matches` has one entry per column in `other_cols`: its `fingerprint`, the Jaccard similarity
    from 0 to 1 (`likeness`) and the matching `spans` in code points. Nulls are treated as empty and
    identical texts have similarity 1. Existing `fingerprint` and `matches` columns are overwritten.
    """

    def compare_row(text: str, *other_texts: str) -> tuple[bytes, list[tuple]]:
        anchors, matches = syncmers.anchors(text), []
        for other_anchors in map(syncmers.anchors, other_texts):
            similarity, spans = syncmers.match(anchors, other_anchors)
            spans = [
                (pos, other_pos, min(size, len(text)))
                for pos, other_pos, size in spans.tolist()
            ]
            matches.append((other_anchors.tobytes(), similarity, spans))
        return anchors.tobytes(), matches

    def compare_batch(batch: pa.Array) -> list[tuple]:
        return [compare_row(*(text or "" for text in row)) for row in batch.to_pylist()]

    result_type = f"struct<fingerprint:binary,matches:array<{_MATCH_SCHEMA}>>"
    results = df.withColumn(
        "matches",
        map_column(F.array(text_col, *other_cols), compare_batch, result_type),
    )
    return results.withColumns(
        {name: F.col("matches")[name] for name in ("fingerprint", "matches")}
    )
