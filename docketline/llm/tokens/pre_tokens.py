"""Split texts into pre-tokens, the runs of letters, digits or symbols within which a tokenizer applies merges.

Texts are split only where the tokenizer is guaranteed to split, regardless of its Unicode version, so a
text's token count always equals the sum over its pre-tokens. Whitespace attaches to the following pre-token.
Context-dependent boundaries, such as those around apostrophes, combining marks and special tokens, are
left for the tokenizer to resolve.
"""

from __future__ import annotations

import re
import string
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from docketline.llm.kernels.chunks import byte_lengths, concatenated_bytes
from docketline.llm.kernels.words import Words

# The two supported splitting rules, as the (normalizer, pre_tokenizer) entries of a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_RULE = (None, _BYTE_LEVEL | {"use_regex": True})
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_RULE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_END_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)

_KINDS = _UNSURE, _LETTER, _DIGIT, _SYMBOL, _APOSTROPHE, _SPACE, _RARE_SPACE = range(7)
_ASCII_KINDS = {
    "'": _APOSTROPHE,
    string.punctuation: _SYMBOL,
    string.digits: _DIGIT,
    string.whitespace: _SPACE,
}
_BMP_SIZE = 0x10000


@dataclass(frozen=True)
class PreTokenizer:
    has_known_rule: bool
    """Whether the splitting rule is supported. If not, texts are left unsplit: still exact, but with no speedup."""
    special_tokens: tuple[bytes, ...]

    @classmethod
    def of(cls, definition: dict) -> PreTokenizer:
        """Build a pre-tokenizer whose splits are safe for the given parsed tokenizer JSON."""
        added_tokens = definition["added_tokens"]
        has_unsupported_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        is_known = (definition["normalizer"], definition["pre_tokenizer"]) in (
            _BYTE_LEVEL_RULE,
            _WORD_END_RULE,
        )
        return cls(
            is_known and not has_unsupported_flags,
            tuple(token["content"].encode() for token in added_tokens),
        )

    def split(self, texts: pa.Array) -> Words:
        """Split non-null, valid UTF-8 texts into pre-tokens that share the input's memory."""
        data = concatenated_bytes(texts)
        sizes = byte_lengths(texts)
        text_starts = np.cumsum(sizes) - sizes
        is_boundary = (
            self._cuts(data) if self.has_known_rule else np.zeros(len(data), bool)
        )
        is_boundary[text_starts[sizes > 0]] = True
        offsets = np.append(np.flatnonzero(is_boundary), len(data))
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        counts = np.diff(np.searchsorted(offsets, text_starts), append=len(pre_tokens))
        return Words(pre_tokens, np.repeat(np.arange(len(texts)), counts), counts)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        content = data.tobytes()
        kinds = _kind_by_code_point()[
            np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        ]
        is_boundary = (data & 0xC0) != 0x80
        is_boundary[is_boundary.copy()] = _build_boundary_table().ravel()[
            np.roll(kinds, 1) * len(_KINDS) + kinds
        ]
        for token in self.special_tokens:
            for match in re.finditer(
                re.escape(token[:1]) + b"(?=" + re.escape(token[1:]) + b")", content
            ):
                is_boundary[match.end() : match.start() + len(token)] = False
        return is_boundary


@cache
def _build_boundary_table() -> np.ndarray:
    table = np.zeros((len(_KINDS), len(_KINDS)), bool)
    table[[_UNSURE, _LETTER, _DIGIT, _SYMBOL, _APOSTROPHE], _SPACE] = True
    table[_LETTER, [_DIGIT, _SYMBOL, _APOSTROPHE]] = True
    table[_DIGIT, [_LETTER, _SYMBOL, _APOSTROPHE]] = True
    table[_SYMBOL, [_LETTER, _DIGIT]] = True
    return table


@cache
def _kind_by_code_point() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _UNSURE, np.uint8)
    kinds[:_BMP_SIZE] = [
        _classify_character(chr(code_point)) for code_point in range(_BMP_SIZE)
    ]
    return kinds


def _classify_character(character: str) -> int:
    for members, kind in _ASCII_KINDS.items():
        if character in members:
            return kind
    legacy_category = unicodedata.ucd_3_2_0.category(character)
    if character.isspace() or legacy_category.startswith("Z"):
        return _RARE_SPACE
    is_stable_letter = (
        legacy_category.startswith("L")
        and unicodedata.normalize("NFC", character).lower().isalpha()
    )
    return _LETTER if is_stable_letter else _UNSURE
