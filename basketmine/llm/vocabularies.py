"""Tokenizer vocabularies and their pre-tokenization rules. No token spans two pre-tokens.

A vocabulary holds its file's contents in memory, so only the driver needs access to the file.
"""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from basketmine.llm.words import Characters, Words, flatten_texts

# Pre-tokenization regex for byte-level vocabularies; each match is one pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contractions and character classes used by SPLIT_PATTERN. All other characters are class 0.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LETTER, _NUMBER, _BLANK = 1, 2, 3
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _BLANK: r"\s+"}


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> "ByteVocabulary | PieceVocabulary":
    """Load a ``.tiktoken`` rank file or a SentencePiece ``.model`` file."""
    classes_by_suffix = {".tiktoken": ByteVocabulary, ".model": SentencePieceVocabulary}
    if Path(path).suffix not in classes_by_suffix:
        raise ValueError(f"{path} is neither a .tiktoken nor a .model file")
    return classes_by_suffix[Path(path).suffix](path)


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class ByteVocabulary:
    """Byte-level BPE ranks from a ``.tiktoken`` file, without special tokens."""

    def __init__(self, path: str):
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def split(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens using a vectorized equivalent of ``SPLIT_PATTERN``."""
        code_points, starts, is_text_start = Characters.of(texts)
        classes = self._character_classes[code_points]
        is_boundary = is_text_start.copy()
        is_boundary[1:] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; a space becomes the word's prefix.
        run_ends = np.flatnonzero(
            (classes[:-1] == _BLANK) & is_boundary[1:] & ~is_text_start[1:]
        )
        is_boundary[run_ends] = True
        is_boundary[run_ends + 1] = code_points[run_ends] != ord(" ")
        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            pos = apostrophes[apostrophes + len(contraction) <= len(code_points)]
            for offset, letter in enumerate(contraction[1:], start=1):
                pos = pos[
                    (code_points[pos + offset] == ord(letter))
                    & ~is_text_start[pos + offset]
                ]
            ends = pos + len(contraction)
            is_boundary[pos + 1], is_boundary[ends[ends < len(code_points)]] = (
                False,
                True,
            )
        return Words.cut(texts, starts[is_boundary])

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Return the token IDs for each pre-token."""
        return [self._merger.encode_ordinary(word.decode()) for word in words]

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return _build_encoding(r"(?s).+", self.ranks)

    @cached_property
    def _character_classes(self) -> np.ndarray:
        """Classify each code point using tiktoken's Unicode tables, which differ from Python's."""
        code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
        all_chars = str(code_points, "utf-32-le")
        byte_ranks = {bytes([n]): n for n in range(256)}
        classes = np.zeros(0x110000, np.uint8)
        for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
            chars = bytes(
                _build_encoding(pattern, byte_ranks).encode_ordinary(all_chars)
            ).decode()
            classes[np.frombuffer(chars.encode("utf-32-le"), "<u4")] = class_id
        return classes


class SentencePieceVocabulary:
    """A SentencePiece model with no text normalization and no pieces that span word boundaries.

    Other models are rejected because their words cannot be encoded independently.
    """

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" ａ  B\t\n") != "▁▁ａ▁▁B\t\n":
            raise ValueError(f"{path} normalises text or adds no leading space")
        if any(
            re.search("[^▁]▁", model.id_to_piece(n)) for n in range(model.vocab_size())
        ):
            raise ValueError(f"{path} has pieces that span words")

    def split(self, texts: pa.Array) -> Words:
        """Split texts into words with their leading spaces, adding the model's prefix space."""
        texts = texts.cast(pa.binary())
        padded = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = flatten_texts(padded)
        is_boundary = data == ord(" ")
        # "▁" also counts as a space. Check only its last byte, as skipping a split is always safe.
        is_boundary[1:] &= (data[:-1] != ord(" ")) & (data[:-1] != "▁".encode()[-1])
        is_boundary[offsets[offsets < len(data)]] = True
        return Words.cut(padded, np.flatnonzero(is_boundary))

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Return the token IDs for each pre-token."""
        # Strip the leading space; the model adds it back unless the remaining text is empty.
        encoded = self._model.encode(
            [word[1:].decode() for word in words], num_threads=1
        )
        return [token_ids or [self._model.piece_to_id("▁")] for token_ids in encoded]
