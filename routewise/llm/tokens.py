"""Byte-level BPE tokens of whole texts."""

from __future__ import annotations

import base64
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """The ids that the ``tokenizers`` library gives for a ``.json`` vocabulary.

    ``tiktoken`` gives the same ids from the rank file beside it at four times the speed.
    It cannot split a run of very many blanks; such a text goes to ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {token.content: i for i, token in self.exact.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    @cached_property
    def widths(self) -> np.ndarray:
        """UTF-8 bytes of each id."""
        return np.array([len(self.fast.decode_single_token_bytes(i)) for i in range(self.fast.n_vocab)])

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> ByteTokenizer:
    """Once per Python worker."""
    return ByteTokenizer(path)
