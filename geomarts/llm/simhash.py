"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Exact duplicates share a fingerprint, so they are searched only once.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_texts
from geomarts.llm.tables import document_key, row_as_struct
from geomarts.llm.union_find import find_roots, union
from geomarts.llm.vantage_trees import find_spanning_edges
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A-Z are lowercased. Repeated shingles count each
    time. Text with fewer than `shingle_words` words is one shingle; text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    votes, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * votes > n_shingles), "little", signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_texts("text", lambda text: simhash(text, shingle_words), "long")
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum document `key` and its `group`."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    return find_roots(
        nodes, "fingerprint", union(find_spanning_edges(nodes, max_distance)), "group"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) per input row.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved. `component_id` is null if every id in the group is null. Columns other than
    `doc_id` and `text` are ignored, and no text is shuffled.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = materialize(_group_fingerprints(fingerprints, max_distance))
    component_ids = groups.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    lookup = lookup_join(
        groups.select("group", "fingerprint"), component_ids, ["group"]
    )
    members = lookup_join(
        fingerprints.select("key.doc_id", "fingerprint"), lookup, ["fingerprint"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the lowest `doc_id` (nulls last) from each group, unchanged.

    Exact duplicate rows are deduplicated too, and all texts with no words fall into one group.
    """
    groups = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = groups.groupBy("group").agg(F.min("key").alias("key"))
    keyed_docs = docs.select(
        document_key().alias("key"), row_as_struct(docs).alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )
