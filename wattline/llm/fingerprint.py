"""Order MinHash fingerprints, which tell texts apart by edit distance.

A text is its sequences of a few bytes, each numbered by how often it came
before, so repeats count.  Each of many hash functions picks the sequences with
the smallest hashes and hashes them again in the order they have in the text.
Two fingerprints then agree where both the content and its order agree.

Defined cases: null texts are empty.  Texts shorter than a sequence are one
sequence; empty texts have a fingerprint of their own.  Of equal doc_ids the
order is by text.  The document after the last is the first, and a single
document is its own next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import mix, shingles, slices

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _numbered(sequences: np.ndarray) -> np.ndarray:
    """Hashes of sequences with the count of earlier ones like them."""
    # Sorting hash and place as one value is several times faster than an argsort.
    bits = np.uint64(len(sequences).bit_length())
    ordered = np.sort(sequences >> bits << bits | np.arange(len(sequences), dtype=np.uint64))
    order = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered >>= bits
    new = np.append(True, ordered[1:] != ordered[:-1])
    place = np.arange(len(ordered))
    number = np.empty(len(ordered), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(sequences + number * np.uint64(0x9E3779B97F4A7C15))


class OrderMinHash:
    """Fingerprints of ``hashes`` values of 16 bits.

    ``length`` is that of a sequence in bytes and ``picked`` how many sequences
    each hash function picks, out of all sequences of the text.  These are
    taken in blocks, so memory does not grow with hash functions times text.
    """

    def __init__(self, length: int = 7, hashes: int = 64, picked: int = 2, block: int = 1 << 11):
        self.length, self.picked, self.block = length, picked, block
        # Odd factors order 32-bit values differently each.
        self.factors = (mix(np.arange(1000, 1000 + hashes, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def _smallest(self, found: np.ndarray) -> np.ndarray:
        """Places of the sequences that each hash function picks, a row per function."""
        short = (found >> np.uint64(32)).astype(np.uint32)
        each, values, places = np.arange(len(self.factors)), [], []
        for at in range(0, len(short), self.block):
            hashed = short[at:at + self.block] * self.factors[:, None]
            for _ in range(min(self.picked, hashed.shape[1])):
                place = hashed.argmin(axis=1)
                values.append(hashed[each, place])
                places.append(at + place)
                hashed[each, place] = np.iinfo(np.uint32).max
        first = np.argsort(np.stack(values, axis=1), axis=1, kind="stable")[:, :self.picked]
        return np.take_along_axis(np.stack(places, axis=1), first, axis=1)

    def values(self, text: bytes) -> np.ndarray:
        found = shingles(_BYTES[np.frombuffer(text, np.uint8)], self.length)
        if not len(found):
            return np.zeros(len(self.factors), np.uint16)
        found = _numbered(found)
        total = np.zeros(len(self.factors), np.uint64)
        for places in np.sort(self._smallest(found), axis=1).T:
            total = mix(total * np.uint64(31) + found[places])
        return (total >> np.uint64(48)).astype(np.uint16)


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents by doc_id, so that each partition also ends with the next one's first.

    Partitions are id ranges of about equal size.  Only each range's bounds are
    known to the driver; texts are shuffled once.
    """
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    ranged = Bucketizer(splits=[-np.inf, *(bounds or [0.0]), np.inf], inputCol="id", outputCol="part").transform(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("id")))
    firsts = ranged.groupBy("part").agg(F.min(F.coalesce("id", F.lit(-1e300))).alias("id")).orderBy("part").collect()
    # Each range's first document also goes to the range before, the very first to the last.
    to = {r["part"]: firsts[i - 1]["part"] for i, r in enumerate(firsts)}
    low = {r["part"]: r["id"] for r in firsts}
    if not to:
        return ranged.select("part", F.lit(0).alias("after"), "doc_id", "text")

    def by_part(values: dict[float, float]):
        return F.element_at(F.create_map(*[F.lit(x) for kv in values.items() for x in kv]), F.col("part"))
    ends = ranged.where(F.col("id") == by_part(low)).select(by_part(to).alias("part"), F.lit(1).alias("after"),
                                                            "doc_id", "text")
    own = ranged.select("part", F.lit(0).alias("after"), "doc_id", "text")
    return (own.unionByName(ends).repartitionById(len(bounds) + 1, F.col("part").cast("int"))
            .sortWithinPartitions("part", "after", "doc_id", "text"))


def edited(text: str, after: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``after``."""
    n = len(text) // 4
    return text[:len(text) - n] + after[:n]


def fingerprints(docs: DataFrame, method: OrderMinHash | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited text.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint
    (hex), and the share of values that a text's fingerprint has in common with
    that of its edited text (near_edited) and of the next text (near_next).
    """
    method = method or OrderMinHash()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                     # the document whose next one is still to come
        for batch in slices(batches):
            rows = []
            for part, after, doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                own = method.values(text.encode())
                if held is not None and held[0] == part:
                    rows.append(_row(method, held[1:], (doc_id, text, own)))
                held = None if after else (part, doc_id, text, own)
            yield _record(rows)
    return _in_order(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _row(method: OrderMinHash, this: tuple, following: tuple) -> tuple:
    doc_id, text, own = this
    changed = edited(text, following[1]).encode()
    theirs = method.values(changed)
    return (doc_id, len(text), hashlib.sha256(changed).hexdigest(), own.tobytes().hex(), theirs.tobytes().hex(),
            float((own == theirs).mean()), float((own == following[2]).mean()))


def _record(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
