"""Exact token counting that skips BPE merging for known single-token words."""

from contextlib import suppress
from functools import cached_property
from itertools import filterfalse

from pyspark.sql import DataFrame

from geomarts.llm.batches import map_texts
from geomarts.llm.vocabulary import (
    WordCache,
    Vocabulary,
    split_into_blocks,
    bytes_to_token_string,
    unspelled,
)


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary strings that, as pre-tokens, encode to exactly one token.

    Vocabulary membership is not enough: earlier merges can segment an entry's bytes in a way that
    makes it unreachable. Each entry is therefore tokenized once, up front, to verify it.
    """
    model = vocabulary.library.model
    single_token_words = set()
    for entry in vocabulary.library.get_vocab(with_added_tokens=False):
        word = entry.removesuffix(vocabulary.word_end)
        # An entry with a partial UTF-8 character cannot be decoded, so it is never a pre-token.
        with suppress(UnicodeError):
            if len(model.tokenize(word)) == 1:
                single_token_words.add(unspelled(word).decode())
    return frozenset(single_token_words)


class TokenCounter:
    """Counts known single-token words directly and runs BPE only on the rest."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole = find_single_token_strings(vocabulary)

    @cached_property
    def _merged_lengths(self) -> WordCache:
        tokenize = self._vocabulary.library.model.tokenize
        return WordCache(
            lambda word: len(tokenize(bytes_to_token_string(word.encode())))
        )

    def _count_block(self, block: str) -> int:
        words = self._vocabulary.pre_tokens(self._vocabulary.normalize(block))
        to_merge = list(filterfalse(self._whole.__contains__, words))
        return (
            len(words)
            - len(to_merge)
            + sum(map(self._merged_lengths.__getitem__, to_merge))
        )

    def count(self, text: str) -> int:
        parts = self._vocabulary.split_specials(text)
        text_blocks = (
            block for part in parts[::2] for block in split_into_blocks(part)
        )
        return len(parts) // 2 + sum(map(self._count_block, text_blocks))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the full text's token count, matching the tokenizers library.

    No BOS or EOS token is added, and a special token in the text counts as one. Null or empty text
    has zero tokens. Rows are processed independently, including duplicates, with no shuffle. An
    existing `n_tokens` column is overwritten and all other columns are preserved.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Vocabulary(tokenizer_path))
    )
    return docs.withColumn(
        "n_tokens",
        map_texts(text_col, lambda text: counter_bc.value.count(text), "long"),
    )
