"""Pack documents into training sequences of fixed length by best-fit decreasing.

Every document is encoded whole and ended by a separator id.  Full windows are cut off overlong documents
first; what remains is placed, longest piece first, into the open sequence with the least sufficient room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table
from nightdesk.llm.token_ids import token_ids

#: Tokens that a task packs together at most; their ids take 4 bytes each.
HELD = 1 << 22


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that finds the least sufficient one."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        """Offer ``sequence`` with ``room`` tokens left."""
        self.at[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``length``, and its room."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, all of 1 to ``capacity``, the sequence it goes to and its offset there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if n == capacity or (found := tree.take(n)) is None:
            found, used = (used, capacity), used + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > n:
            tree.put(found[0], found[1] - n)
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """The pieces of all packed documents, one row each, with their token ids.

    Columns: ``id_col``; ``start``, the document's ids before the piece; ``length``; ``ids``, little-endian
    unsigned 32-bit integers; ``doc_tokens``, with the separator; ``sequence_id`` and ``offset``, the place in
    a sequence, which pieces fill from 0 without gaps.  A null or empty text is a document of the separator
    alone; repeated rows are packed as often as they come; an empty table gives none; other columns are ignored.
    Each task packs its own rows, at most ``HELD`` tokens (or one document) at a time, so nothing is shuffled and
    a lost task repeats only itself.  The few sequences that stay partly filled are the last of each such share.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, window = token_ids(tokenizer), np.uint32(end_id).tobytes(), 4 * capacity
        first = TaskContext.get().partitionId() << 32
        ids, start, length, total, pieces, held = [], [], [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            sizes = np.array(length, np.int64)
            sequence, offset = best_fit_decreasing(sizes, capacity)
            own = pa.concat_arrays(ids)
            for k in range(0, len(sizes), 1024):
                s = slice(k, k + 1024)
                yield pa.RecordBatch.from_arrays([
                    own[s], pa.array(start[s], pa.int64()), pa.array(sizes[s]), pa.array(pieces[s], pa.binary()),
                    pa.array(total[s], pa.int64()), pa.array(sequence[s] + first), pa.array(offset[s])], names)
            first += int(sequence.max()) + 1
            for x in (ids, start, length, total, pieces):
                x.clear()

        for batch in batches:
            for i, tokens in enumerate(encode(batch.column(1))):
                tokens += end
                cuts = range(0, len(tokens), window)
                ids.append(batch.column(0)[i:i + 1].take(pa.array([0] * len(cuts))))
                for at in cuts:
                    piece = tokens[at:at + window]
                    pieces.append(piece)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    total.append(len(tokens) // 4)
                held += len(tokens) // 4
                if held >= HELD:
                    yield from packed()
                    held = 0
        if held:
            yield from packed()

    schema = f"""`{id_col}` {rows.schema[0].dataType.simpleString()}, start bigint, length bigint, ids binary,
        doc_tokens bigint, sequence_id bigint, offset bigint"""
    return rows.mapInArrow(place, schema)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
