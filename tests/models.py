"""Small made-up sentiment models that tests run in place of a trained network."""

import struct
from dataclasses import dataclass

import regex


@dataclass(frozen=True)
class WordListModel:
    """Logits from net word hits d: l_k = d * (k - 3) / 2, worked out in Python."""

    weights: tuple

    def cache_key(self):
        return ("word list", hash(self.weights))

    def __call__(self):
        table, words = dict(self.weights), regex.compile(r"\p{L}+")

        def predict(texts):
            hits = [sum(table.get(w, 0) for w in words.findall(t.lower())) for t in texts]
            return [[d * (k - 3) / 2.0 for k in range(1, 6)] for d in hits]

        return predict


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _message(*fields) -> bytes:
    """A protocol buffer message from (field number, int, text or bytes)."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += _varint(number << 3) + _varint(value)
        else:
            value = value.encode() if isinstance(value, str) else value
            out += _varint(number << 3 | 2) + _varint(len(value)) + value
    return out


def onnx_word_sums(table: list[list[float]]) -> bytes:
    """An ONNX model whose five logits are the sums of the table rows of a text's token ids."""
    raw = b"".join(struct.pack("<5f", *row) for row in table)
    weights = _message((1, len(table)), (1, 5), (2, 1), (8, "table"), (9, raw))
    gather = _message((1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather"))
    axes = _message((1, "axes"), (8, 1), (20, 7))
    keep = _message((1, "keepdims"), (3, 0), (20, 2))
    total = _message((1, "rows"), (2, "logits"), (4, "ReduceSum"), (5, axes), (5, keep))

    def value(name: str, kind: int, *dims: str) -> bytes:
        shape = _message(*[(1, _message((2, d))) for d in dims])
        return _message((1, name), (2, _message((1, _message((1, kind), (2, shape))))))

    graph = _message((1, gather), (1, total), (2, "sums"), (5, weights),
                     (11, value("input_ids", 7, "text", "token")), (12, value("logits", 1, "text", "star")))
    return _message((1, 7), (7, graph), (8, _message((1, ""), (2, 11))))
