"""Token ids of texts with a byte-level tokenizer."""

from __future__ import annotations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How texts are split before merging: the usual pattern of such vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that byte-level vocabularies write as the character of that number;
#: the others, in order, are the characters from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTED}))}


class TokenIds:
    """An encoder from a tokenizer file of the tokenizers library.

    The file is read once, where the encoder is made, and travels with it, so
    tasks need no access to the path. Ids are those of that library. A faster
    one with the same vocabulary does the work, except for texts with runs of
    white space too long for it. Where the name of a special token occurs in a
    text, it is that token.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.file = file.read()
        self.dtype = "<u2" if Tokenizer.from_str(self.file).get_vocab_size() <= 2**16 else "<u4"
        self.encoding: tiktoken.Encoding | None = None

    def __getstate__(self) -> dict:
        return {"file": self.file, "dtype": self.dtype, "encoding": None}

    def load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.file)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(LETTERS[c] for c in token): i for token, i in vocabulary if token not in special}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if self.encoding is None:
            self.load()
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)
