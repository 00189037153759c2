"""The byte-level BPE split of text into pre-tokens.

The tokenizer libraries and the ``regex`` module may know different Unicode
versions. A character that Python's own tables call unassigned can therefore
fall into different classes; texts holding one are left to the library whole.
"""

from __future__ import annotations

import unicodedata

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split_pretokens = regex.compile(PATTERN).findall


def has_unsettled_character(piece: str) -> bool:
    """Whether a piece holds a character newer than Python's Unicode tables."""
    return not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece)
