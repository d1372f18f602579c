"""Fast tokenization for operators that encode text in bulk."""

from functools import cached_property

import numpy as np
import tiktoken

from geomarts.llm.vocabulary import (
    Vocabulary,
    split_into_blocks,
    is_unicode_stable,
    unspelled,
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_FAST_BLOCK_SIZE = 1 << 18


class BulkEncoder:
    """Encoder that matches `tokenizers`, using tiktoken (10x faster) where the ids are identical.

    Both backends load lazily, so a process that only broadcasts the encoder loads neither.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _is_ranked(self) -> bool:
        # tiktoken applies merges in token id order and emits in-vocabulary words as single tokens.
        vocabulary = self._vocabulary
        token_to_id, merges = vocabulary.model()
        merged_ids = [token_to_id[left + right] for left, right in merges]
        tokenize = vocabulary.library.model.tokenize
        return (
            not (vocabulary.folds or vocabulary.word_end)
            and merged_ids == sorted(merged_ids)
            and all(len(tokenize(token)) == 1 for token in token_to_id)
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        token_to_id = self._vocabulary.library.get_vocab(with_added_tokens=False)
        return tiktoken.Encoding(
            "packing",
            pat_str=self._vocabulary.pattern,
            mergeable_ranks={
                unspelled(token): token_id for token, token_id in token_to_id.items()
            },
            special_tokens=self._vocabulary.specials,
        )

    def _encode_block(self, block: str) -> np.ndarray:
        if (
            self._is_ranked
            and len(block) <= _MAX_FAST_BLOCK_SIZE
            and is_unicode_stable(block)
        ):
            return self._fast.encode_to_numpy(block, allowed_special="all")
        return np.array(
            self._vocabulary.library.encode(block, add_special_tokens=False).ids, "<u4"
        )

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [self._encode_block(block) for block in split_into_blocks(text)]
        )
