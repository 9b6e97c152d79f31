"""Toxicity scores from a factorization machine over hashed words.

The model is a weight for each word and a short vector for each word; the dot
product of two words' vectors is the weight of the pair.  So it can learn that
an insult together with the mention of a group is worse than either alone,
which a sum of word weights cannot.

Defined cases: null and empty texts get the score of a text without any known
word.  Without labels of both kinds, every score is the share of toxic labels
(0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import WORD_CHARS, hash_words, ragged, slices

SIZE = 1 << 20


class Machine(NamedTuple):
    """Bias, and per known word its hash (sorted), weight and vector."""

    bias: float
    words: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def _table(row: np.ndarray, column: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How often each word is in each text, up to 4: more repeats say no more."""
    found = np.bincount(row * shape[1] + column, minlength=shape[0] * shape[1])
    return np.minimum(found, 4).reshape(shape).astype(np.float32)


def _logit(x: np.ndarray, model: Machine) -> np.ndarray:
    """Scores of a matrix of word counts."""
    pairs = (x @ model.factors) ** 2 - x ** 2 @ model.factors ** 2
    return model.bias + x @ model.weights + pairs.sum(axis=1) / 2


def learn(labelled: DataFrame, documents: int = 12_000, words: int = 1024, rank: int = 4,
          rounds: int = 250, seed: int = 7) -> Machine:
    """Learn from columns ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Fits about ``documents`` labelled texts, picked by a hash of their ids, on
    the ``words`` hashed words that tell the two labels apart best.
    """
    labelled = labelled.where("toxic IS NOT NULL")
    total = labelled.count()
    picked = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20))
                            < (1 << 20) * min(1.0, documents / max(total, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = hash_words(batch.column("text"), WORD_CHARS)
            places = found.hashes % np.uint64(SIZE)
            yield pa.record_batch({"toxic": batch.column("toxic").cast(pa.int32()), "words": ragged(
                [places[a:b].astype(np.int32) for a, b in zip(found.first[:-1], found.first[1:], strict=True)],
                pa.int32())})
    sample = picked.select("text", "toxic").mapInArrow(run, "toxic int, words array<int>").toArrow().combine_chunks()
    toxic = sample["toxic"].to_numpy().astype(np.float32)
    share = float(toxic.mean()) if len(toxic) else 0.0
    none = Machine(float(np.log((share + 1e-6) / (1 - share + 1e-6))), np.zeros(0, np.uint64),
                   np.zeros(0, np.float32), np.zeros((0, rank), np.float32))
    if share in (0.0, 1.0):
        return none

    lists = sample["words"].combine_chunks()
    sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(toxic)), sizes)
    once = np.unique(row * SIZE + flat)
    among = np.bincount(once % SIZE, minlength=SIZE)
    own = np.bincount(once % SIZE, toxic[once // SIZE], minlength=SIZE)
    # How far a word's count among toxic texts is from chance, in standard deviations.
    surprise = np.abs(own - among * share) / np.sqrt(among * share * (1 - share) + 1)
    surprise[among < 3] = 0
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:words])
    place = np.full(SIZE, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[flat] >= 0
    x = _table(row[used], place[flat[used]], (len(toxic), len(chosen)))
    model = none._replace(words=chosen.astype(np.uint64), weights=np.zeros(len(chosen), np.float32),
                          factors=np.random.default_rng(seed).normal(0, 0.01, (len(chosen), rank)).astype(np.float32))
    return _fit(model, x, toxic, rounds)


def _fit(model: Machine, x: np.ndarray, y: np.ndarray, rounds: int, rate: float = 0.05, decay: float = 3e-4) -> Machine:
    """Adam on the logistic loss over all rows at once; both labels weigh the same in total."""
    weight = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum()).astype(np.float32)
    values = [np.float32([model.bias]), model.weights, model.factors]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    squares = x ** 2
    for t in range(1, rounds + 1):
        now = Machine(float(values[0][0]), model.words, values[1], values[2])
        error = (1 / (1 + np.exp(-np.clip(_logit(x, now), -30, 30))) - y) * weight
        sums = x @ now.factors
        slopes = [np.float32([error.sum()]), x.T @ error + decay * np.sign(now.weights) * 0.3,
                  x.T @ (error[:, None] * sums) - now.factors * (squares.T @ error)[:, None] + decay * now.factors]
        for i, (slope, (first, second)) in enumerate(zip(slopes, moments, strict=True)):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            values[i] = values[i] - rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return Machine(float(values[0][0]), model.words, values[1], values[2])


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """(doc_id, score): from 0 to 1, higher where a text is likelier toxic; even odds are 0.5."""
    place = np.full(SIZE, -1, np.int32)
    place[model.words.astype(np.int64)] = np.arange(len(model.words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = hash_words(batch.column("text"), WORD_CHARS)
            at = place[(found.hashes % np.uint64(SIZE)).astype(np.int64)]
            known = np.flatnonzero(at >= 0)
            row = np.searchsorted(found.first, known, "right") - 1
            x = _table(row, at[known], (batch.num_rows, len(model.words)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(
                1 / (1 + np.exp(-np.clip(_logit(x, model), -30, 30))), pa.float64())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
