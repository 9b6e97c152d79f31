"""Log-likelihood of whole documents under a gated recurrent language model.

The model's symbols are the most frequent words; every other word is one of a
few kinds, told apart by its last letters.  A word of a kind then gets its share
of that kind by how often the corpus holds it, with one share for all unseen
words.  Word counts cover all documents learned from.  Most words have their
counts at hand in every task; only the rare rest is joined by a shuffle.

Defined cases: null and empty texts have one token, the end.  Rows without a
doc_id are scored like others.  Without documents to learn from, every count is
0 and the model has only its starting weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import recurrent_model
from wattline.llm.staging import stored
from wattline.llm.text import LOWER, NOT_SPACE, buffer_of, mix, ragged, signed, slices, span_hashes, word_spans

CLASSES, CLASS_SIZE, HIDDEN = 48, 48, 24
#: Symbols of the last class stand for the kinds of words that have no symbol.
WORDS = (CLASSES - 1) * CLASS_SIZE
#: Words whose counts every task holds: 12 bytes each.
COUNTS_AT_HAND = 1 << 19
_END = mix(np.array([11], np.uint64))[0]


class Vocabulary(NamedTuple):
    """Counts of the more frequent words (sorted by hash), and totals over all words."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray      # each word's symbol, -1 if it has none
    kind_share: np.ndarray   # log10 of the sum of count + 1 over each kind's words, and 1
    tokens: int
    words: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and kinds of each text's words and end, and where texts start."""
    data, offsets = buffer_of(texts)
    found = word_spans(data, offsets, NOT_SPACE)
    hashes = span_hashes(data, found.starts, found.ends)
    # Lower-cased like the hashes, so each word is of one kind.
    last = LOWER[data[found.ends - 1]].astype(np.int64) if len(hashes) else np.zeros(0, np.int64)
    second = LOWER[data[np.maximum(found.ends - 2, found.starts)]] if len(hashes) else last
    kinds = (last * 31 + second * 7) % CLASS_SIZE
    at = found.first[1:]
    return np.insert(hashes, at, _END), np.insert(kinds, at, 0), found.first + np.arange(len(found.first))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, kind, count) over all texts, ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 25):
            hashes, kinds, _ = _tokens(batch.column("text"))
            order = np.argsort(hashes)
            edges = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
            yield pa.record_batch({"word": pa.array(signed(hashes[order][edges])),
                                   "kind": pa.array(kinds[order][edges].astype(np.int32)),
                                   "count": pa.array(np.diff(np.append(edges, len(order))))})
    return (docs.select("text").mapInArrow(run, "word long, kind int, count long")
            .groupBy("word", "kind").agg(F.sum("count").alias("count")))


def vocabulary(counted: DataFrame) -> Vocabulary:
    """What every task needs to know of the counts: a bounded part and totals."""
    by_count = counted.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).toPandas()
    above = by_count["words"].cumsum()
    least = int(by_count["count"][above <= COUNTS_AT_HAND].min()) if (above <= COUNTS_AT_HAND).any() else 1 << 62
    held = counted.where(F.col("count") >= least).toArrow()
    hashes = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], held["count"].to_numpy()[order]
    symbols = np.full(len(hashes), -1)
    top = np.lexsort((hashes, -counts))[:WORDS]
    symbols[top] = np.arange(len(top))
    if _END not in hashes[top]:
        symbols[hashes == _END] = WORDS - 1      # a rare end only occurs in tiny corpora
    sums = np.ones(CLASS_SIZE)
    for r in counted.groupBy("kind").agg((F.sum("count") + F.count("*")).alias("sum")).collect():
        sums[r["kind"]] += r["sum"]
    np.subtract.at(sums, held["kind"].to_numpy()[order][symbols >= 0], counts[symbols >= 0] + 1)
    return Vocabulary(hashes, counts, symbols, np.log10(np.maximum(sums, 1)),
                      int((by_count["count"] * by_count["words"]).sum()), int(by_count["words"].sum()))


def _look_up(v: Vocabulary, hashes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's symbol, and its count or -1 if that is not at hand."""
    at = np.minimum(np.searchsorted(v.hashes, hashes), max(len(v.hashes) - 1, 0))
    known = v.hashes[at] == hashes if len(v.hashes) else np.zeros(len(hashes), bool)
    if not known.any():
        return WORDS + kinds, np.full(len(hashes), -1)
    symbols = np.where(known, v.symbols[at], -1)
    return np.where(symbols >= 0, symbols, WORDS + kinds), np.where(known, v.counts[at], -1)


def _end_symbol(v: Vocabulary) -> int:
    return int(_look_up(v, np.array([_END]), np.zeros(1, np.int64))[0][0])


def _texts(batch: pa.RecordBatch, v: Vocabulary) -> list[np.ndarray]:
    """The symbols of each text."""
    hashes, kinds, first = _tokens(batch.column("text"))
    symbols, _ = _look_up(v, hashes, kinds)
    return [symbols[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]


def learn(docs: DataFrame, v: Vocabulary, tokens: int = 250_000, rounds: int = 4) -> recurrent_model.Weights:
    """Train on all documents, starting from weights that fit a sample of about ``tokens`` tokens.

    Documents are dealt over the rounds by a hash of their ids.  In each round
    every task trains on its own share, and the weights are averaged after it.
    """
    share = min(1.0, tokens / max(v.tokens, 1))
    picked = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"symbols": ragged([t.astype(np.int32) for t in _texts(batch, v)], pa.int32())})
    texts = [np.array(t, np.int64) for t in picked.select("text").mapInArrow(run, "symbols array<int>")
             .toArrow()["symbols"].to_pylist()]
    counts = np.bincount(v.symbols[v.symbols >= 0], v.counts[v.symbols >= 0], minlength=CLASSES * CLASS_SIZE)
    counts[WORDS:] = 10 ** v.kind_share
    start = recurrent_model.new_weights(CLASSES, CLASS_SIZE, HIDDEN, counts)
    weights = recurrent_model.train(start, texts, _end_symbol(v))
    for i in range(rounds):
        dealt = F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(rounds)) == i
        weights = _averaged(docs.where(dealt), v, weights)
    return weights


def _averaged(docs: DataFrame, v: Vocabulary, weights: recurrent_model.Weights) -> recurrent_model.Weights:
    """The mean of what each task makes of the weights, by the tokens it trained on."""
    end = _end_symbol(v)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = {k: w.copy() for k, w in weights.items()}, 0
        for batch in slices(batches):
            texts = _texts(batch, v)
            own = recurrent_model.train(own, texts, end, lanes=512, rounds=1, rate=2e-3)
            seen += sum(map(len, texts))
        if seen:
            yield pa.record_batch({"tokens": [seen], "sum": [(recurrent_model.packed(own).astype(np.float64) * seen).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            for n, row in zip(batch["tokens"].to_pylist(), batch["sum"], strict=True):
                tokens += n
                total = total + np.frombuffer(row.as_buffer())
        if tokens:
            yield pa.record_batch({"tokens": [tokens], "sum": [total.tobytes()]})
    # Tasks add up most rows, so the driver holds a few, however many partitions there are.
    sums = docs.select("text").mapInArrow(fit, "tokens long, sum binary").repartition(8).mapInArrow(
        add, "tokens long, sum binary").collect()
    if not sums:
        return weights
    total = np.sum([np.frombuffer(r["sum"]) for r in sums], axis=0)
    return recurrent_model.unpacked(total / sum(r["tokens"] for r in sums), weights)


def log_likelihoods(docs: DataFrame, learned_from: DataFrame) -> DataFrame:
    """log10 probability of every text under word counts and under the model.

    Returns doc_id, n_tokens, n_known
    (tokens seen in ``learned_from``), train_tokens, base_score (each token by
    its count plus one) and score (the recurrent model).
    """
    counted = stored(count_words(learned_from), "word_counts")
    v = vocabulary(counted)
    weights, end = learn(learned_from, v), _end_symbol(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, limit=1 << 25):
            hashes, kinds, first = _tokens(batch.column("text"))
            symbols, counts = _look_up(v, hashes, kinds)
            at_hand = counts >= 0
            other = symbols >= WORDS
            logs = np.log10(np.where(at_hand, counts, 0) + 1.0)

            def sums(x: np.ndarray, first: np.ndarray = first) -> np.ndarray:
                return np.add.reduceat(x, first[:-1])        # every text has its end, so none is empty
            model = recurrent_model.score(weights, symbols, first, end) / np.log(10)
            shares = np.where(other, logs - v.kind_share[np.where(other, symbols - WORDS, 0)], 0.0)
            missing = np.flatnonzero(~at_hand)
            edges = np.searchsorted(missing, first)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "row": np.arange(row, row + batch.num_rows),
                "n_tokens": np.diff(first), "known": sums(at_hand.astype(np.int64)), "base": sums(logs),
                "model": model + sums(shares),
                "rare": ragged([signed(hashes[missing[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)],
                               pa.int64())})
            row += batch.num_rows
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, row long, n_tokens long, known long, base double, model double, rare array<long>"), "scores")

    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counted.select("word", "count"), "word").groupBy("row")
            .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more")))
    more, per_token = F.coalesce("more", F.lit(0.0)), float(np.log10(v.tokens + v.words + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("model") + more).alias("score"))
