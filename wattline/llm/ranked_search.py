"""Ranked lexical search: the documents that match each query text best.

A term counts more the fewer documents hold it, and its repeats count less and less,
the more so in long documents.  All arithmetic is in whole numbers, so scores are
the same however the documents are dealt out.

The documents are read once, to keep how often each holds a term that a query
asks for.  Each task then turns ranges of documents into a tree of impacts (see
``impact_tree``) and searches it for every query; the best of each task are merged.
Queries are worked off in blocks of bounded size, so any number of them can be searched for.

Defined cases: a null or empty text holds no terms; such documents are never found and such
queries find nothing.  Repeated rows are found, or searched for, each on their own.
Equal scores are ordered by doc_id, a missing one first.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.llm.impact_tree import best_columns, build
from wattline.llm.staging import stored
from wattline.llm.text import WORD_CHARS, hash_words, ragged, slices

#: Terms that the queries of one block may hold together, and documents of one tree.
BLOCK_TERMS = 1 << 20
TREE_DOCUMENTS = 1 << 13
#: Numbers that a search may keep for each term and range of documents.
_SEARCH_CELLS = 1 << 24

_COUNTS = "doc_id array<long>, length array<long>, document array<int>, term array<int>, times array<int>"


class Query(NamedTuple):
    """One query text: its different terms, as places in the block's list, and their repeats."""

    item_id: object
    terms: np.ndarray
    times: np.ndarray


def _blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """Queries in blocks, each with the sorted hashes of its terms."""
    rows, held = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        hashes = hash_words(pa.array([row["text"]], pa.string()), WORD_CHARS).hashes
        if held + len(hashes) > BLOCK_TERMS and rows:
            yield _block(rows)
            rows, held = [], 0
        if len(hashes):
            rows.append((row["item_id"], hashes))
            held += len(hashes)
    if rows:
        yield _block(rows)


def _block(rows: list[tuple]) -> tuple[np.ndarray, list[Query]]:
    terms = np.unique(np.concatenate([hashes for _, hashes in rows]))
    return terms, [Query(item_id, *np.unique(np.searchsorted(terms, hashes), return_counts=True)) for item_id, hashes in rows]


def _term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per slice of documents their ids and lengths, and how often each holds a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), WORD_CHARS)
            place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            asked = terms[place] == words.hashes
            document = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[asked]
            cells, times = np.unique(document * len(terms) + place[asked], return_counts=True)
            columns = [np.diff(words.first), cells // len(terms), cells % len(terms), times]
            yield pa.record_batch([
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id").cast(pa.int64())),
                *[ragged([c], kind) for c, kind in zip(columns, [pa.int64()] + 3 * [pa.int32()], strict=True)]],
                ["doc_id", "length", "document", "term", "times"])
    return docs.select("doc_id", "text").mapInArrow(run, _COUNTS)


def _weights(counts: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term, number of documents with a term, and their terms in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, length = np.zeros(terms, np.int64), 0, 0
        for batch in batches:
            holders += np.bincount(batch.column("term").flatten(), minlength=terms)
            lengths = np.asarray(batch.column("length").flatten())
            documents, length = documents + np.count_nonzero(lengths), length + int(lengths.sum())
        place = np.append(np.flatnonzero(holders), [terms, terms + 1])
        yield pa.record_batch({"place": pa.array(place), "total": pa.array(np.append(holders[holders > 0], [documents, length]))})
    # One row per term of the block at most reaches the driver.
    totals = counts.select("term", "length").mapInArrow(run, "place long, total long").groupBy("place").sum("total").toArrow()
    total = np.zeros(terms + 2, np.int64)
    total[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    documents, length = int(total[-2]), int(total[-1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in total[:-2].tolist()]
    return np.array(weights, np.int64), documents, length


def _ranges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Counts of up to ``size`` documents (or one slice) at a time: ids, lengths, documents, terms, times."""
    held, rows = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            ids, *numbers = (batch.column(c)[i].values for c in range(5))
            if rows and rows + len(ids) > size:
                yield _joined(held)
                held, rows = [], 0
            held.append((ids, *map(np.asarray, numbers), rows))
            rows += len(ids)
    if held:
        yield _joined(held)


def _joined(parts: list[tuple]) -> tuple:
    ids, lengths, documents, terms, times, starts = zip(*parts, strict=True)
    documents = [d.astype(np.int64) + start for d, start in zip(documents, starts, strict=True)]
    return pa.concat_arrays(ids), *map(np.concatenate, (lengths, documents, terms, times))


def _search(counts: DataFrame, queries: list[Query], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The best documents of each task for each query: item, doc_id, score."""
    # Rows of terms with like weights lie together, which keeps the bounds of the tree close.
    row_of = np.empty(len(weights), np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(weights))
    size = min(TREE_DOCUMENTS, max(64, _SEARCH_CELLS // max(len(q.terms) for q in queries)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), pa.array([], pa.int64()))] * len(queries)
        for ids, lengths, document, term, times in _ranges(batches, size):
            norm = 75 + (25 * lengths * documents) // max(length, 1)
            impact = weights[term] * (1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * norm[document]))
            counted = impact > 0
            if not counted.any():
                continue
            tree = build(row_of[term[counted]], document[counted], impact[counted])
            for i, query in enumerate(queries):
                scores, found = best[i]
                least = int(scores[-1]) if len(scores) == k else 1
                columns, sums = best_columns(tree, row_of[query.terms], query.times, k, least)
                if len(columns):
                    best[i] = _first(np.append(scores, sums), pa.concat_arrays([found, ids.take(pa.array(columns))]), k)
        for i, (scores, found) in enumerate(best):
            if len(scores):
                yield pa.record_batch({"item": pa.array(np.full(len(scores), i)), "doc_id": found, "score": pa.array(scores)})
    return counts.mapInArrow(run, "item long, doc_id long, score long")


def _first(scores: np.ndarray, ids: pa.Array, k: int) -> tuple[np.ndarray, pa.Array]:
    """The k highest scores and their ids; of equal ones those with the smallest ids."""
    missing = np.asarray(ids.is_null())
    order = np.lexsort((np.asarray(ids.fill_null(0)), ~missing, -scores))[:k]
    return scores[order], ids.take(pa.array(order))


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id and score.

    Only documents that share a term with the item, one that not nearly all documents
    hold, have a score and are returned.
    """
    spark, item_id = docs.sparkSession, items.schema["item_id"].dataType
    out = spark.createDataFrame([], StructType().add("item_id", item_id).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for terms, queries in _blocks(items):
        counts = stored(_term_counts(docs, terms), "term_counts")
        found = _search(counts, queries, *_weights(counts, len(terms)), k)
        # A block has fewer queries than terms, so this side is small however many there are in all.
        names = F.broadcast(spark.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)],
                                                  StructType().add("item", "long").add("item_id", item_id)))
        in_order = [F.desc("score"), F.asc_nulls_first("doc_id")]
        # The best of some tasks are merged first, as each task has found its own.
        for group in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*in_order))).where(F.col("rank") <= k)
        out = out.unionByName(stored(found.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return out
