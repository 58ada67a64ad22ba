"""Packing documents into training sequences by Karmarkar-Karp differencing.

Documents become token ids with an end id. Every full window of a long document
is a sequence of its own. What is left of each document is cut into pieces,
and the pieces of a stretch of documents are shared out over as few windows as
can hold them. Differencing starts with each piece as a partial partition and
keeps merging the two with the largest imbalance, the fullest window of one
with the emptiest of the other, so all windows end up nearly equal. If one
exceeds the capacity, the stretch is partitioned again with one window more.

Nothing is shuffled: each task packs the documents that it reads, stretch by
stretch. A task that runs again makes the same sequences with the same ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import text_chunks
from starlens.llm.tokens import TextEncoder

#: Pieces that are balanced together; more give fuller windows but take longer.
STRETCH_PIECES = 600


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Share out items of the given sizes over ``windows`` windows of nearly equal size.

    Returns the items of each window. A partial partition is a list of (sum,
    number, items) in falling order, without its empty windows; items are
    nested pairs until the end, so that a merge costs no copying.
    """
    heap = [(-size, k, [(size, k, k)]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        merged = a[:len(a) - shared] + b[:len(b) - shared]
        for x, y in zip(a[len(a) - shared:], reversed(b[len(b) - shared:])):
            merged.append((x[0] + y[0], made, (x[2], y[2])))
            made += 1
        merged.sort(reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        if least:
            merged = [(s - least, n, items) for s, n, items in merged]
        made += 1
        heapq.heappush(heap, (-merged[0][0], made, merged))
    result = []
    for _, _, items in heap[0][2] if heap else []:
        stack, flat = [items], []
        while stack:
            item = stack.pop()
            stack.extend(item) if isinstance(item, tuple) else flat.append(item)
        result.append(flat)
    return result


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows for which differencing leaves none above ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        shares = difference(sizes, windows)
        if all(sum(sizes[k] for k in share) <= capacity for share in shares):
            return shares
        windows += 1


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 1,
                   longest_piece: int = 512) -> DataFrame:
    """Where each token of ``docs`` (doc_id, text) goes in sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (of its ids as unsigned 32-bit little-endian integers),
    doc_tokens (ids of its document, the end id included), sequence_id and
    offset (its place in the sequence). A NULL or empty text is just its end id.
    Repeated rows are packed each by itself. An empty table has no sequences.
    ``rank_file`` is read by every worker.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TextEncoder(rank_file), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, piece)) for piece in pieces], schema)

        def share_out() -> list[tuple]:
            nonlocal sequence, waiting
            placed = []
            for window in balanced_windows([piece[2] for piece in waiting], capacity):
                offset = 0
                for k in sorted(window):
                    placed.append((*waiting[k], sequence, offset))
                    offset += waiting[k][2]
                sequence += 1
            waiting = []
            return placed

        for chunk, _, _ in text_chunks(batches):
            placed = []
            for doc_id, text in zip(chunk.column(0).to_pylist(), chunk.column(1).to_pylist()):
                ids = encode(text) + end
                tokens = len(ids) // 4
                whole = tokens // capacity * capacity
                cuts = [*range(0, whole, capacity),
                        *np.linspace(whole, tokens, -(-(tokens - whole) // longest_piece) + 1, dtype=int)[:-1],
                        tokens]
                for start, stop in zip(cuts, cuts[1:]):
                    start, stop = int(start), int(stop)
                    piece = (doc_id, start, stop - start, crc32(ids[4 * start:4 * stop]), tokens)
                    if start < whole:
                        placed.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append(piece)
                if len(waiting) >= STRETCH_PIECES:
                    placed += share_out()
            yield rows(placed)
        yield rows(share_out())

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]])
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, ", ".join(f"{name} long" for name in schema.names))
