"""Fast byte-level BPE encoding of whole texts inside tasks.

A byte-level BPE encodes each word, with the space before it, by itself. Words
repeat, so their ids are remembered; only new words and unusual spacing go
through the tokenizer.
"""

from __future__ import annotations

import base64
import re
from array import array

import tiktoken

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The vocabulary's only special token; tokenizers map its string to its id.
END_OF_TEXT = "<|endoftext|>"
#: Words whose ids one worker remembers.
REMEMBERED_WORDS = 300_000
#: A space next to other white space, where words do not split by themselves.
WIDE_SPACE = re.compile(r" \s|\s ")


class _Words(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to ids as unsigned 32-bit little-endian bytes, from a file of merge ranks.

    The string of the special token becomes its id, or ordinary text if
    ``special`` is false.
    """

    def __init__(self, rank_file: str, special: bool = True):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._end = array("I", [len(ranks)]).tobytes()
        self._words = _Words(self._encode)
        self._special = special

    def __call__(self, text: str) -> bytes:
        if self._special and END_OF_TEXT in text:
            return self._end.join(map(self, text.split(END_OF_TEXT)))
        if WIDE_SPACE.search(text):
            return array("I", self._encode(text)).tobytes()
        first, *words = text.split(" ")
        return array("I", self._encode(first)).tobytes() + b"".join(map(self._words.__getitem__, words))
