"""Streaming BPE encoding and decoding in constant memory, implemented as a transducer.

Later bytes in a word can only affect earlier tokens within a bounded distance, which depends solely
on the merge list (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Tokens further
back are stable and are emitted immediately.

Token ids are serialized as little-endian unsigned 32-bit integers.
"""

import codecs
import struct
import sys
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_column, map_texts
from geomarts.llm.vocabulary import (
    BLOCK_CHARS,
    WordCache,
    Vocabulary,
    bytes_to_token_string,
    unspelled,
)

_NO_MERGE = sys.maxsize

# A pre-token this far from the end of the text is final: contractions span up to three characters.
_SPLIT_LOOKAHEAD = 4


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(ids: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(ids) // 4}I", ids)


def compute_required_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of bytes that must follow a token before it is stable.

    A merge that depends on unread bytes makes its left token unstable. This propagates further left
    only through a later merge whose right token was built from that token. The lookahead is the
    longest such dependency chain, plus one for the last byte, which may turn out to end the word.
    """
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    chain_lengths: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if (
            max(merge_ranks.get(token, 0) for token in (left, right, left + right))
            > rank
        ):
            raise ValueError(
                f"merge {rank} has a token of a later merge: no lookahead is proven"
            )
        right_chain_length = chain_lengths.get(right, 0)
        while right in merge_ranks:
            right = merges[merge_ranks[right]][0]
            right_chain_length = max(right_chain_length, chain_lengths.get(right, 0))
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), len(left) + right_chain_length
        )
    return max(chain_lengths.values(), default=0) + 1


class Transducer:
    """Static lookup tables for a tokenizer file. `Encoder` and `Decoder` hold per-text state."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {vocabulary.decoder}")
        ids, merges = vocabulary.model()
        self.vocabulary = vocabulary
        self.lookahead = compute_required_lookahead(merges)
        self.window = 2 * self.lookahead + max(map(len, ids))

        alphabet = bytes_to_token_string(bytes(range(256)))
        self._inner_ids = [ids[byte] for byte in alphabet]
        self._last_ids = [ids[byte + vocabulary.word_end] for byte in alphabet]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = [ids[left + right] for left, right in merges]
        self._widths = {token_id: len(token) for token, token_id in ids.items()}

        # If the tokenizer file has no decoder, tokens are emitted verbatim, separated by spaces.
        self.separator = b"" if vocabulary.decoder else b" "
        to_bytes = unspelled if vocabulary.decoder else str.encode
        self.outputs = {
            token_id: self.separator + to_bytes(token)
            for token, token_id in ids.items()
        }
        for special, token_id in vocabulary.specials.items():
            self.outputs[token_id] = self.separator + special.encode()

    def _merge(self, data: bytes, ends_word: bool) -> list[int]:
        tokens = list(map(self._inner_ids.__getitem__, data))
        if ends_word:
            tokens[-1] = self._last_ids[data[-1]]
        get_rank = self._ranks.get
        merged_ids = self._products
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        while (min_rank := min(ranks)) != _NO_MERGE:
            idx = ranks.index(min_rank)
            del tokens[idx], ranks[idx]
            tokens[idx] = token = merged_ids[min_rank]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], token), _NO_MERGE)
            if idx + 1 < len(tokens):
                ranks[idx] = get_rank((token, tokens[idx + 1]), _NO_MERGE)
        return tokens

    def advance(self, data: bytes, ends_word: bool) -> tuple[bytes, bytes]:
        """Return a word's stable token ids and the bytes left to buffer (at most one window)."""
        stable_ids, start = [], 0
        while len(data) - start > self.window:
            limit = start + self.window - self.lookahead
            for token in self._merge(data[start : start + self.window], False):
                if start + self._widths[token] > limit:
                    break
                stable_ids.append(token)
                start += self._widths[token]
        if ends_word:
            return pack_ids(stable_ids + self._merge(data[start:], True)), b""
        return pack_ids(stable_ids), data[start:]

    @cached_property
    def word_ids(self) -> WordCache:
        return WordCache(lambda word: self.advance(word.encode(), True)[0])

    def encode(self, text: str) -> bytes:
        return b"".join(_feed_in_blocks(Encoder(self), text))

    def decode(self, ids: bytes) -> str:
        return "".join(_feed_in_blocks(Decoder(self), ids))


def _feed_in_blocks(codec: "Encoder | Decoder", data: str | bytes):
    for start in range(0, len(data), BLOCK_CHARS):
        end = start + BLOCK_CHARS
        yield codec.feed(data[start:end], final=end >= len(data))


def _may_compose(char: str) -> bool:
    """Return whether `char` (a combining mark or jamo) may compose with the previous character."""
    return (
        unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
        or "\u1160" <= char <= "\u11ff"
    )


class Encoder:
    """Incrementally encodes one text, giving the same result for any chunk boundaries.

    Each stage buffers only what the next chunk could change: a partial special token, a character
    with its combining marks, the last few characters and one window of an incomplete word.
    """

    def __init__(self, transducer: Transducer):
        self._transducer = transducer
        self._vocabulary = transducer.vocabulary
        self._unmatched = self._uncomposed = self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The total number of buffered characters and bytes."""
        return sum(
            map(len, (self._unmatched, self._uncomposed, self._unsplit, self._unmerged))
        )

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume a chunk and return the newly stable token ids. If `final`, flush all buffers."""
        specials = self._vocabulary.specials
        *complete_parts, tail = self._vocabulary.split_specials(self._unmatched + chunk)
        ids = [
            self._normalize(text, True) + pack_ids([specials[special]])
            for text, special in zip(complete_parts[::2], complete_parts[1::2])
        ]
        cutoff = (
            len(tail)
            if final
            else max(len(tail) - max(map(len, specials), default=0), 0)
        )
        self._unmatched = tail[cutoff:]
        return b"".join([*ids, self._normalize(tail[:cutoff], final)])

    def _normalize(self, text: str, final: bool) -> bytes:
        text = self._uncomposed + text
        starter_indices = (
            idx for idx in reversed(range(len(text))) if not _may_compose(text[idx])
        )
        cutoff = len(text) if final else next(starter_indices, 0)
        self._uncomposed = text[cutoff:]
        return self._split(self._vocabulary.normalize(text[:cutoff]), final)

    def _split(self, text: str, final: bool) -> bytes:
        text, self._unsplit = self._unsplit + text, ""
        if final:
            return self._merge(self._vocabulary.pre_tokens(text), "")
        spans = self._vocabulary.spans(text)
        stable_end = len(text) - _SPLIT_LOOKAHEAD
        words = [text[start:end] for start, end in spans if end <= stable_end]
        start = spans[len(words)][0] if len(words) < len(spans) else len(text)
        # Buffer enough of a long incomplete word to match the same character class next time.
        cutoff = max(start, stable_end - _SPLIT_LOOKAHEAD)
        self._unsplit = text[cutoff:]
        return self._merge(words, text[start:cutoff])

    def _merge(self, words: list[str], partial_word: str) -> bytes:
        advance, head_ids = self._transducer.advance, b""
        if self._unmerged and words:
            head_ids, self._unmerged = advance(
                self._unmerged + words.pop(0).encode(), True
            )
        tail_ids, self._unmerged = advance(
            self._unmerged + partial_word.encode(), False
        )
        return (
            head_ids
            + b"".join(map(self._transducer.word_ids.__getitem__, words))
            + tail_ids
        )


class Decoder:
    """Incrementally decodes token ids, buffering at most one incomplete UTF-8 character."""

    def __init__(self, transducer: Transducer):
        self._outputs = transducer.outputs
        self._leading = len(transducer.separator)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, final: bool = False) -> str:
        """Return newly decoded text. Unknown ids are skipped and invalid bytes become U+FFFD."""
        data = b"".join(map(self._outputs.get, unpack_ids(ids), repeat(b"")))
        if data:
            data, self._leading = data[self._leading :], 0
        return self._characters.decode(data, final)


class StreamingBpe:
    """Encodes and decodes columns to match the tokenizers library, without adding special tokens.

    Nulls are treated as empty. Rows are processed independently, including duplicates, with no
    shuffle. Existing output columns are overwritten and all other columns are preserved.
    """

    def __init__(self, tokenizer_path: str):
        self._transducer = Transducer(Vocabulary(tokenizer_path))

    def _shared(self, df: DataFrame):
        return df.sparkSession.sparkContext.broadcast(self._transducer)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an `ids` column with the token ids of the full text."""
        transducer_bc = self._shared(docs)
        ids = map_texts(
            text_col, lambda text: transducer_bc.value.encode(text), "binary"
        )
        return docs.withColumn("ids", ids)

    def decode(self, docs: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode the token ids, including special tokens, into a `decoded` column."""
        transducer_bc = self._shared(docs)

        def decode_batch(batch) -> list[str]:
            return [transducer_bc.value.decode(ids or b"") for ids in batch.to_pylist()]

        return docs.withColumn("decoded", map_column(ids_col, decode_batch, "string"))

    def encode_and_decode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `ids` and `decoded` in a single Python pass, to inspect round-trip loss."""
        transducer_bc = self._shared(docs)

        def round_trip(text: str) -> tuple[bytes, str]:
            ids = transducer_bc.value.encode(text)
            return ids, transducer_bc.value.decode(ids)

        results = docs.withColumn(
            "ids", map_texts(text_col, round_trip, "struct<ids:binary,decoded:string>")
        )
        return results.withColumns(
            {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
        )
