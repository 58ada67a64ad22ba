"""Encoding and decoding with a word-level BPE, by a trie of words that share prefixes.

The words of a byte-pair encoding with word ends are encoded one by one, so a
corpus needs each distinct word only once. Words that begin alike are encoded
alike up to where they part: whatever follows, the encoding of a prefix stays the
encoding that its last token and the encoding before that token give. The trie
therefore keeps one state for each prefix, its last token, and a depth-first pass
works out the states of new nodes from those of their ancestors.

The last token of a prefix is the one vocabulary entry that ends it and that stays
apart from the token before it: no merge of lower rank than their own joins the
two where they touch.
"""

from __future__ import annotations

import gc
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.support import text_chunks

#: How many nodes, pieces of text and pairs of tokens a worker holds of each before it starts anew.
REMEMBERED = 300_000
#: Longer pieces of text are encoded each time they occur.
LONGEST_REMEMBERED = 64
_NEVER = 1 << 62

# What a byte is: ASCII letter, digit or white space, other ASCII, or part of another character.
_LETTER, _DIGIT, _SPACE, _OTHER, _WIDE = range(5)
_KIND = np.full(256, _WIDE, np.uint8)
_KIND[:128] = [_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else
               _SPACE if b == 32 or 9 <= b <= 13 else _OTHER for b in range(128)]
# Two kinds between which every match of the split pattern ends. White space stays with what it follows.
_CUT = np.zeros((5, 5), bool)
_CUT[_SPACE, [_LETTER, _DIGIT, _OTHER, _WIDE]] = True
_CUT[_LETTER, [_DIGIT, _OTHER]] = True
_CUT[_DIGIT, [_LETTER, _DIGIT, _OTHER]] = True
_CUT[_OTHER, _DIGIT] = True


class _Borders(dict):
    """Whether two tokens can stand side by side, worked out once for each pair."""

    def __init__(self, stays_apart):
        super().__init__()
        self.stays_apart = stays_apart

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[pair] = self.stays_apart(*pair)
        return found


class MergeRules:
    """The merges of a BPE vocabulary with word ends, and which tokens they leave side by side.

    A token that ends a word has the suffix of the vocabulary. Merges must build
    on earlier merges only and give each token once, as training does.
    """

    def __init__(self, model: dict):
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.rank: dict[str, int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.joined: dict[tuple[str, str], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, (list, tuple)) else merge.split(" ")
            token = left + right
            if token in self.rank or max(self.rank.get(left, -1), self.rank.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} of the vocabulary is not one that training gives")
            self.rank[token], self.parts[token], self.joined[left, right] = rank, (left, right), rank
        self._edges = {}, {}
        self.apart = _Borders(self._stays_apart)
        #: Tokens by their text; those that end a word apart, without the suffix.
        self.inner, self.final = {}, {}
        for token in self.ids:
            if token in self.parts and not self._stays_apart(*self.parts[token], self.rank[token]):
                continue  # its own text is encoded in another way
            if token.endswith(self.suffix) and token != self.suffix:
                self.final[token[:-len(self.suffix)]] = token
            else:
                self.inner[token] = token
        #: The lengths of the tokens that end with the same three letters, and shorter ones.
        self.lengths = defaultdict(lambda: {2, 1})
        for text in (*self.inner, *self.final):
            self.lengths[text[-3:]].add(len(text))
        self.lengths = {end: sorted(found, reverse=True) for end, found in self.lengths.items()}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What lies at one end of ``token``, the earliest first, and the rank of the merge that ends it."""
        edge = self._edges[side].get(token)
        if edge is None:
            until, part, found = _NEVER, token, []
            while part in self.parts:
                found.append((part, until))
                until, part = self.rank[part], self.parts[part][side]
            edge = self._edges[side][token] = [(part, until), *reversed(found)]
        return edge

    def _stays_apart(self, left: str, right: str, before: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``before`` joins the two tokens where they touch.

        Of equal merges the leftmost goes first, so one inside ``left`` comes
        before one across the border, and that before one inside ``right``.
        """
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while i < len(ends) and j < len(begins):
            (a, a_until), (b, b_until) = ends[i], begins[j]
            rank = self.joined.get((a, b), _NEVER)
            if rank < before and rank < a_until and rank <= b_until:
                return False
            i, j = i + (a_until <= b_until), j + (b_until <= a_until)
        return True


class WordTrie:
    """Distinct words and the last token of each of their prefixes.

    The nodes lie in a dictionary under their prefixes. The end of a word is not
    a node, as its last letter is a symbol of its own.
    """

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.last: dict[str, str] = {}

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each of the words with its tokens.

        Words are taken in order, which visits the trie depth first: a new node
        follows those of all shorter prefixes, whose states it builds on.
        """
        inner, final, last = self.rules.inner, self.rules.final, self.last
        for word in sorted(words):
            if len(word) > LONGEST_REMEMBERED:
                # The prefixes of a very long word would take too much room; they are known by length instead.
                tokens = {}
                for place in range(1, len(word)):
                    tokens[place] = self._last_token(word, place, inner, tokens.__getitem__)
                token_before = tokens.__getitem__
            else:
                def token_before(place: int) -> str:
                    return last[word[:place]]
                known = len(word) - 1
                while known and word[:known] not in last:
                    known -= 1
                for place in range(known + 1, len(word)):
                    last[word[:place]] = self._last_token(word, place, inner, token_before)
            found = [self._last_token(word, len(word), final, token_before)]
            place = len(word) - len(found[0]) + len(self.rules.suffix)
            while place:
                found.append(token_before(place))
                place -= len(found[-1])
            yield word, found[::-1]

    def _last_token(self, word: str, place: int, tokens: dict[str, str], token_before) -> str:
        """The last token of the first ``place`` letters of ``word``; ``token_before`` gives that of fewer letters."""
        for length in self.rules.lengths.get(word[max(0, place - 3):place], (2, 1)):
            if length <= place:
                token = tokens.get(word[place - length:place])
                if token is not None and (length == place or self.rules.apart[token_before(place - length), token]):
                    return token
        raise ValueError(f"the vocabulary lacks a symbol of {word!r}")


class PieceEncoder:
    """Encodes texts cut into pieces (a word or punctuation, and the space behind it), remembering pieces.

    Normalizing and splitting are the tokenizer file's own; merging is the trie's.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        if spec.get("decoder") is not None or spec.get("post_processor") is not None:
            raise ValueError("only tokenizers without a decoder and a post-processor are supported")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = [token.encode() for token in special]
        rules = MergeRules(spec["model"])
        ids = rules.ids | special
        #: Each token's id as it stands in the output.
        self.written = {token: number.to_bytes(4, "little") for token, number in ids.items()}
        texts = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            texts[number] = token.encode() + b" "
        #: The text of each id, and the space that follows it.
        self.texts = pa.array(texts, pa.large_binary())
        self.trie = WordTrie(rules)
        self.known: dict[bytes, bytes] = {}

    def cut(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Texts cut where words end; the pieces as a dictionary array, and each text's first piece.

        Letters that nothing can combine with become lower case here, so that
        words written in several ways are one piece.
        """
        kind = _KIND[flat]
        begins = np.ones(len(flat) + 1, bool)
        begins[1:-1] = _CUT[kind[:-1], kind[1:]]
        upper = (flat >= 65) & (flat <= 90)
        upper[:-1] &= kind[1:] != _WIDE
        text = flat.tobytes()
        for token in self.special:
            start = text.find(token)
            while start >= 0:
                end = start + len(token)
                if np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left"):
                    begins[start + 1:end] = False
                    begins[[start, end]] = True
                start = text.find(token, start + 1)
        begins[offsets] = True
        cuts = np.flatnonzero(begins)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(flat + 32 * upper.astype(np.uint8))])
        return pieces.dictionary_encode(), np.searchsorted(cuts, offsets)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as unsigned 32-bit little-endian integers."""
        known, written = self.known, self.written
        new = {piece: self._words(piece) for piece in pieces if piece not in known}
        if len(self.trie.last) > REMEMBERED:
            self.trie.last.clear()
        words = {word: b"".join([written[token] for token in tokens])
                 for word, tokens in self.trie.encode({word for found in new.values() for word in found})}
        for piece, found in new.items():
            # A piece without words is white space or a special token.
            new[piece] = b"".join([words[word] for word in found]) if found else written.get(piece.decode("utf-8", "replace"), b"")
        result = [new[piece] if piece in new else known[piece] for piece in pieces]
        if len(known) > REMEMBERED:
            known.clear()  # but for the pieces at hand, the frequent ones among them
            new = dict(zip(pieces, result))
        known.update((piece, ids) for piece, ids in new.items() if len(piece) <= LONGEST_REMEMBERED)
        return result

    def _words(self, piece: bytes) -> list[str]:
        """The words of a piece in the letters of the vocabulary; none for a special token."""
        word = piece.rstrip(b" \t\n\v\f\r")
        if word.isalpha() and word.islower():
            return [word.decode()]
        if piece in self.special:
            return []
        return [word for word, _ in self.split(self.normalize(piece.decode("utf-8", "replace")))]

    def decode(self, ids: pa.Array) -> tuple[memoryview, np.ndarray]:
        """The texts of ``ids`` one after another, a space after each, and where each begins."""
        return _joined(pc.take(self.texts, ids))


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this worker process, which remembers words from task to task."""
    encoder = PieceEncoder(tokenizer_file)
    gc.freeze()  # the vocabulary stays, so later garbage collections need not look at it
    return encoder


def _joined(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Large binary values one after another, and where each begins."""
    _, offsets, data = values.buffers()
    return memoryview(data or b""), np.frombuffer(offsets, np.int64)[:len(values) + 1]


def encode_and_decode(docs: DataFrame, tokenizer_file: str, keep: tuple = ("doc_id",)) -> DataFrame:
    """The token ids of whole texts, and the texts that the ids decode to.

    Returns ``keep``, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian integers) and
    ``decoded`` for each row of ``docs``, as the tokenizers library gives them without
    adding special tokens; those written in a text are recognized. A NULL or empty
    text has no ids. Repeated rows each have a row, an empty table has none, and
    other columns of ``docs`` play no part, whatever their names. A task holds a few
    million bytes of text at a time, or one longer text. ``tokenizer_file`` is read by
    every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for chunk, flat, offsets in text_chunks(batches, "_text"):
            pieces, first = encoder.cut(flat, offsets)
            found = pa.array(encoder(pieces.dictionary.to_pylist()), pa.large_binary())
            ids, starts = _joined(pc.take(found, pieces.indices))
            ends = starts[first]
            decoded, starts = encoder.decode(pa.array(np.frombuffer(ids, "<u4")))
            text_ends = starts[ends // 4]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:len(keep)], pa.array(np.diff(ends) // 4),
                 pa.array([bytes(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
                 # The space after a text's last token is not part of it.
                 pa.array([bytes(decoded[a:max(a, b - 1)]) for a, b in zip(text_ends, text_ends[1:])], pa.binary())],
                names=[*keep, "n_tokens", "ids", "decoded"])

    rows = docs.select(*keep, F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    encoded = rows.mapInArrow(encode, f"{kinds}, n_tokens long, ids binary, decoded binary")
    return encoded.withColumn("decoded", F.col("decoded").cast("string"))
