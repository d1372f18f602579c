"""Byte-level BPE tokenizer loading, text normalization and pre-tokenization."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from pathlib import Path

import regex
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

BLOCK_CHARS = 1 << 16

# The ByteLevel pre-tokenizer's built-in split pattern, which is not stored in the tokenizer file.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The only supported normalizer sequence, as serialized in tokenizer files.
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# In a vocabulary, printable bytes map to themselves and the rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + n
    for n, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

_WORD_START = re.compile(r" (?=\S)")


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bytes_to_token_string(data: bytes) -> str:
    """Encode bytes as a byte-level vocabulary string."""
    return data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def unspelled(entry: str) -> bytes:
    """Decode a vocabulary entry to its raw bytes."""
    return entry.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def split_into_blocks(text: str) -> Iterator[str]:
    """Split long text at word boundaries into blocks that can be tokenized independently."""
    start = 0
    while boundary := _WORD_START.search(text, start + BLOCK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@cache
def _unstable_unicode_pattern() -> re.Pattern:
    legacy_category = unicodedata.ucd_3_2_0.category
    stable_chars = (
        c
        for c in map(chr, range(0x10000))
        if legacy_category(c) not in ("Cn", "Cs") and c != "Σ"
    )
    return re.compile(f"[^{re.escape(''.join(stable_chars))}]")


def is_unicode_stable(text: str) -> bool:
    """Return whether all Unicode libraries classify, compose and lowercase the text identically.

    This holds for the Basic Multilingual Plane characters of Unicode 3.2, except capital sigma,
    which Python lowercases by context. Other text falls back to the slower tokenizers library.
    """
    return text.isascii() or not _unstable_unicode_pattern().search(text)


class WordCache(dict):
    """A bounded cache that memoizes a function for recently seen short words."""

    GENERATION, LONGEST_WORD = 150_000, 64

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, word: str):
        result = self._older.get(word) or self._function(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.GENERATION:
                self._older = dict(self)
                self.clear()
            self[word] = result
        return result


def _split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


class Vocabulary:
    """A tokenizer file, loaded once and small enough to broadcast, so executors need no local copy."""

    def __init__(self, path: str):
        self._source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._source)
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} does not hold a plain BPE model")
        if config["normalizer"] not in (
            None,
            {"type": "Sequence", "normalizers": _EXPECTED_NORMALIZERS},
        ):
            raise ValueError(f"unsupported normalizer: {config['normalizer']}")

        self.pattern = _split_pattern(config["pre_tokenizer"])
        self.folds = config["normalizer"] is not None
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.decoder: str | None = config["decoder"] and config["decoder"]["type"]
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_token = regex.compile(self.pattern)

    @cached_property
    def library(self) -> Tokenizer:
        """The equivalent `tokenizers.Tokenizer`, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def model(self) -> tuple[dict[str, int], list[list[str]]]:
        """Return the token-to-id mapping and the merges in priority order."""
        model = json.loads(self._source)["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return model["vocab"], merges

    def split_specials(self, text: str) -> list[str]:
        """Split the text into ordinary text (even indices) and special tokens (odd indices)."""
        return self._special.split(text)

    def normalize(self, text: str) -> str:
        """Normalize the text for pre-tokenization.

        Whitespace may be left unchanged, since tokenizers with a normalizer discard it anyway.
        """
        if not self.folds:
            return text
        if is_unicode_stable(text):
            return unicodedata.normalize("NFC", text).lower()
        return self.library.normalizer.normalize_str(text)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each pre-token in normalized text."""
        if is_unicode_stable(text):
            return [match.span() for match in self._pre_token.finditer(text)]
        return [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def pre_tokens(self, text: str) -> list[str]:
        """Split normalized text into pre-tokens, whose boundaries BPE merges never cross."""
        if is_unicode_stable(text):
            return self._pre_token.findall(text, concurrent=False)
        return [text[start:end] for start, end in self.spans(text)]
