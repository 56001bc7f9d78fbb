"""Token ids of whole texts, from a file of byte-pair ranks."""

from __future__ import annotations

import base64
import os

import tiktoken

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 2


def ranks_path(folder: str | None = None) -> str:
    """The rank file in the given folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """An encoding in which text that looks like a special token is ordinary text."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
