"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed three-byte letter sequences.
Each language has several centroids, found by clustering some of its texts, so
one language may hold kinds of text that differ (prose, lists, tables).  A text
gets the language of the centroid with the highest cosine, and is rejected when
even that is too far away.

Defined cases: null texts and texts without a letter are ``und`` with score 0.
Without any labelled text to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import LOWER, buffer_of, byte_table, slices

UNKNOWN = "und"
SIZE = 1 << 12

_LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_FOLDED = np.where(_LETTERS, LOWER, 0x20).astype(np.uint32)


class Centroids(NamedTuple):
    """What is learned: a weight per dimension, and unit vectors with their languages."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least_similarity: float


def counts(texts: pa.Array) -> np.ndarray:
    """Letter-sequence counts, a row of SIZE per text."""
    data, offsets = buffer_of(texts)
    letters = _FOLDED[data]
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> np.uint32(20)
    out = np.zeros((len(texts), SIZE), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 2:
            out[i] = np.bincount(codes[a:b - 2], minlength=SIZE)
    return out


def vectors(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length; zero rows stay zero."""
    weighted = np.log1p(found) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SIZE, np.int64), 0
        for batch in slices(batches, limit=1 << 21):
            total += (counts(batch.column("text")) > 0).sum(axis=0)
            rows += batch.num_rows
        if rows:
            yield pa.record_batch({"place": np.arange(-1, SIZE), "documents": np.append(rows, total)})
    totals = (texts.select("text").mapInArrow(run, "place long, documents long")
              .groupBy("place").agg(F.sum("documents").alias("documents")).toArrow().to_pydict())
    by_place = dict(zip(totals["place"], totals["documents"], strict=True))
    return np.array([by_place.get(i, 0) for i in range(SIZE)]), by_place.get(-1, 0)


def _clusters(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of a spherical k-means that starts from rows far apart."""
    chosen = [0]
    for _ in range(min(k, len(rows)) - 1):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centres = rows[chosen]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def learn(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> Centroids:
    """Learn from columns ``doc_id``, ``text`` and ``lang``.

    Weights count every labelled text.  Centroids come from about
    ``per_language`` texts of each language, picked by a hash of their ids.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    frequencies, rows = _document_frequencies(labelled)
    idf = (np.log((1 + rows) / (1 + frequencies)) + 0.05).astype(np.float32)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Centroids(idf, np.zeros((0, SIZE), np.float32), [], 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
                            < F.element_at(share, F.col("lang")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 21):
            rows = counts(batch.column("text"))
            yield pa.record_batch({"lang": batch.column("lang"), "counts": pa.array([r.tobytes() for r in rows])})
    sample = picked.select("lang", "text").mapInArrow(run, "lang string, counts binary").toArrow()
    found = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float32).reshape(-1, SIZE)
    units, langs = vectors(found, idf), np.array(sample["lang"].to_pylist(), object)
    centres, names = [], []
    for lang in sorted(set(langs)):
        own = _clusters(units[langs == lang], clusters)
        centres.append(own)
        names += [lang] * len(own)
    learned = np.concatenate(centres) if centres else np.zeros((0, SIZE), np.float32)
    return Centroids(idf, learned, names, _least_similarity(units @ learned.T, langs, np.array(names, object)))


def _least_similarity(near: np.ndarray, langs: np.ndarray, names: np.ndarray) -> float:
    """The similarity that tells learned languages from others.

    ``near`` has the similarity of each learned text to each centroid.  To the
    centroids of other languages a text is foreign, so the limit is what 95 %
    of a typical language's texts stay below there.  It is at least half, and at
    most all, of what 99 % of texts reach in their own language.
    """
    if not len(near):
        return 0.0
    reached = float(np.quantile(near.max(axis=1), 0.01))
    foreign = [np.quantile(near[langs == lang][:, names != lang].max(axis=1), 0.95)
               for lang in set(names) if (names != lang).any()]
    return min(reached, max(reached / 2, float(np.median(foreign)) if foreign else 0.0))


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (a cosine from 0 to 1) and ``lang_rejected`` to documents."""
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "lang_score", "lang_rejected")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 21):
            found = counts(batch.column("text"))
            near = vectors(found, model.idf) @ model.vectors.T
            if not model.languages:
                near = np.zeros((len(found), 1), np.float32)
            best, score = near.argmax(axis=1), np.clip(near.max(axis=1), 0, 1).astype(float)
            blank = ~_has_letter(batch.column("text")) | (not model.languages)
            score[blank] = 0.0
            langs = [UNKNOWN if b else model.languages[i] for b, i in zip(blank, best, strict=True)]
            yield pa.record_batch([*[batch.column(f.name) for f in kept], pa.array(langs, pa.string()),
                                   pa.array(score), pa.array(blank | (score < model.least_similarity))],
                                  [*[f.name for f in kept], "lang_pred", "lang_score", "lang_rejected"])
    schema = (docs.select(*[f"`{f.name}`" for f in kept]).schema.add("lang_pred", "string")
              .add("lang_score", "double").add("lang_rejected", "boolean"))
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


_ASCII_LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A))


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = buffer_of(texts)
    seen = np.append(0, np.cumsum(_ASCII_LETTERS[data]))[offsets]
    found = np.diff(seen) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return found
