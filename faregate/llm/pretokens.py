"""Wrap a third-party tokenizer and find the split points that leave a text's tokenization unchanged."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from faregate.llm.words import Words, to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte classes. _VISIBLE is the lead byte of a non-ASCII character that cannot be whitespace.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _VISIBLE, _SPACE, _BREAK, _UNSURE = range(8)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class Tokenizer:
    """A tokenizer loaded from a Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    No special tokens are added, and truncation and padding are disabled. Special tokens in the input
    get the library's default handling. Only plain byte-level BPE is split into pre-tokens. Other
    tokenizers treat each text as one pre-token, which is still exact but gains nothing from lookups.
    """

    def __init__(self, path: str):
        self._is_sentencepiece = path.endswith(".model")
        self._can_cut = False
        if self._is_sentencepiece:
            self._library = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        config_json = Path(path).read_text(encoding="utf-8")
        self._library = tokenizers.Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(config_json)
        self._can_cut = _is_plain_byte_level(config)
        self._special = [
            re.compile(re.escape(token["content"].encode()))
            for token in config["added_tokens"]
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode texts with the underlying library, single-threaded because Spark already uses every core."""
        if self._is_sentencepiece:
            return self._library.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split each text into contiguous pre-tokens whose concatenated token ids equal those of the full text."""
        data, text_bounds = to_utf8_buffer(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            _mark_byte_level_splits(is_split, data, text_bounds)
            for match in (
                match for pattern in self._special for match in pattern.finditer(data)
            ):
                # The library treats a special token as the end of a text, so keep preceding whitespace attached.
                is_split[max(match.start() - 1, 0) : match.end()] = False
        is_split[text_bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return Words(
            data,
            split_offsets[:-1],
            split_offsets[1:],
            np.searchsorted(split_offsets, text_bounds),
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isalnum():
        return _LETTER if character.isalpha() else _DIGIT
    if character.isspace():
        return _SPACE if character == b" " else _BREAK
    if ord("!") <= byte <= ord("~"):
        return _APOSTROPHE if character == b"'" else _SIGN
    return _VISIBLE if byte >= 0xC2 and byte not in _WHITESPACE_LEAD_BYTES else _UNSURE


def _always_splits(prev_class: int, next_class: int) -> bool:
    """Return whether the byte-level regex always splits between two byte classes."""
    if prev_class in (_LETTER, _DIGIT):
        return next_class not in (prev_class, _VISIBLE, _UNSURE)
    if prev_class == _SIGN:
        return next_class in (_LETTER, _DIGIT, _SPACE, _BREAK)
    return prev_class == _APOSTROPHE and next_class in (_DIGIT, _SPACE, _BREAK)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_SPLIT_PAIRS = bytes(_always_splits(*divmod(pair, 16)) for pair in range(256))


def _mark_byte_level_splits(
    is_split: np.ndarray, data: bytes, text_bounds: np.ndarray
) -> None:
    """Mark, in place, the split points of the byte-level regex that hold for every Unicode version.

    The regex matches runs of letters, digits or other symbols, each with an optional leading space,
    and runs of whitespace, excluding the last character if more text follows.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_split[1:-1] = np.frombuffer(
        (classes[:-1] * 16 + classes[1:]).tobytes().translate(_SPLIT_PAIRS), bool
    )

    next_is_visible = np.append(classes[1:] <= _VISIBLE, False)[: len(classes)]
    next_is_visible[text_bounds[text_bounds > 0] - 1] = False
    is_last_break = next_is_visible & (classes == _BREAK)
    is_split[:-1] |= is_last_break | (next_is_visible & (classes == _SPACE))
    is_split[1:] |= is_last_break
