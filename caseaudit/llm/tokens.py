"""Token ids of whole documents under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

END_OF_DOCUMENT = 2

# The vocabulary's own split pattern.
_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str):
    """The encoder of a rank file, loaded once per Python process.

    Special tokens are those that the tokenizer's JSON file of the same name
    adds; without such a file there are none.
    """
    import tiktoken

    described = f"{os.path.splitext(path)[0]}.json"
    added = {}
    if os.path.exists(described):
        with open(described, encoding="utf-8") as f:
            added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks,
                             special_tokens=added)


def document_ids(text: str | None, path: str) -> np.ndarray:
    """A document's ids as unsigned 32-bit integers, ended by ``END_OF_DOCUMENT``; NULL counts as empty."""
    ids = encoding(path).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids.astype("<u4", copy=False), np.uint32(END_OF_DOCUMENT))


def cut(length: int, capacity: int) -> Iterator[tuple[int, int, int]]:
    """(piece, start, length) of a document of ``length`` ids.

    Only a document over ``capacity`` is cut.  Its pieces are full but for
    the first, which takes the remainder.
    """
    first = length % capacity or capacity
    yield 0, 0, first
    for piece, start in enumerate(range(first, length, capacity), 1):
        yield piece, start, capacity
