"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into pieces whose lengths are the sequence length divided by
1, 2, 4 and so on.  Each length is a class, and a sequence of a class holds a
fixed number of its pieces, so it is exactly full.  Pieces shorter than the
last class fill sequences one after another, cut where a sequence ends.  Every
worker fills its own sequences: there is no shuffle, and one document at most
is held with the few sequences still open.

Defined cases: null and empty texts have only the end token.  Repeated rows are
packed each on their own.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattline.llm.text import slices
from wattline.llm.tokens import encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Fills sequences of up to ``capacity`` ids, a power of two, on one worker."""

    def __init__(self, capacity: int, classes: int, first_id: int):
        self.capacity = capacity
        self.sizes = [capacity >> k for k in range(classes)]
        self.open: dict[int, list[Piece]] = {size: [] for size in self.sizes}
        self.short: list[Piece] = []
        self.short_length = 0
        self.next_id = first_id
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        for size in self.sizes:
            while total - start >= size:
                self.open[size].append(Piece(doc_id, start, total, ids[start:start + size]))
                start += size
                if len(self.open[size]) == self.capacity // size:
                    self._close(self.open[size])
                    self.open[size] = []
        if start < total:
            self._append(Piece(doc_id, start, total, ids[start:]))

    def _append(self, piece: Piece) -> None:
        """Next-fit: put a piece in the sequence of short ones, cut at its end."""
        while self.short_length + len(piece.ids) >= self.capacity:
            head, piece = piece.cut(self.capacity - self.short_length)
            self._close([*self.short, head])
            self.short, self.short_length = [], 0
            if not len(piece.ids):
                return
        self.short.append(piece)
        self.short_length += len(piece.ids)

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            self.rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, self.next_id, offset))
            offset += len(p.ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open: full sequences first, the rest as sequences of a power of two each."""
        for pieces in self.open.values():
            for p in pieces:
                self._append(p)
        rest, left = self.short, self.short_length
        while left:
            size = 1 << (left.bit_length() - 1)
            part, room = [], size
            while room:
                head, tail = rest[0].cut(min(room, len(rest[0].ids)))
                part.append(head)
                room -= len(head.ids)
                rest = [tail, *rest[1:]] if len(tail.ids) else rest[1:]
            self._close(part)
            left -= size

    def taken(self) -> pa.RecordBatch:
        """The rows of sequences closed since the last call."""
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows = []
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    def detach(self) -> None:
        """Copy the ids of open pieces, so that the batch they came from can go."""
        for pieces in (*self.open.values(), self.short):
            pieces[:] = [p._replace(ids=p.ids.copy()) for p in pieces]


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1,
         classes: int = 6) -> DataFrame:
    """One row for each piece of each document.

    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names.  A document's ids are those of its
    text and ``end_id``.  Pieces of a sequence stand at ``offset`` without gaps;
    only sequences of ``capacity`` ids and, at the end of each partition, a few
    whose length is a smaller power of two come out, so none needs padding.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, classes, TaskContext.get().partitionId() << 33)
        for batch in slices(batches):
            ids, first = encoder(definition).encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                packer.add(doc_id, ids[a:b])
            packer.detach()
            yield packer.taken()
        packer.finish()
        yield packer.taken()
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
