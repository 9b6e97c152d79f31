"""Groups of near-duplicate documents, by an exact join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  All shingles have one global order, common ones last.  Similar sets
must then share one of their first few shingles, so documents meet in small
buckets named by such a shingle's smallest holder, and each bucket is joined
with a prefix tree.  Documents with equal sets are one entry throughout, and a
large bucket is cut into parts that each hold its smallest member, so neither
exact nor near copies pile up in one task.

Defined cases: a text of fewer words than a shingle has its whole word sequence
as one shingle.  Null and empty texts have no shingles and link with nothing.
Rows that share a doc_id count as one document when links are followed, and
each keeps its own row.  A row without doc_id gets no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.components import connected
from wattline.llm.id_filter import may_hold
from wattline.llm.prefix_tree import similar_pairs
from wattline.llm.staging import stored
from wattline.llm.text import distinct, hash_words, mix, ragged, shingles, signed, slices

#: Shingles ordered last; more would only need more memory, fewer only more comparisons.
COMMON_SHINGLES = 1 << 17
#: One in so many shingles of a set is looked at beyond those needed to meet at all.
SPARE = 20
#: Shingles that one part of a bucket may hold.
PART_SHINGLES = 1 << 21


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    found = hash_words(texts)
    return [distinct(shingles(found.hashes[a:b], words))
            for a, b in zip(found.first[:-1], found.first[1:], strict=True)]


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and hash; per slice of documents its repeated shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch.column("text"), words)
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            repeated = counts >= max(3, len(sets) // 256)
            none = [np.zeros(0, np.int64)] * (len(sets) - 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                "repeated": ragged([signed(values[repeated]), *none], pa.int64()),
                "holders": ragged([counts[repeated], *none], pa.int64()),
            })
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, repeated array<long>, holders array<long>")


def _first_shingles(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """The first shingles of each set in the global order, rare and common ones apart.

    Of a set of n shingles, one that is similar lacks n - ceil(n * percent / 100)
    at most.  With n / SPARE more than that taken from both, they have as many in
    common among those taken, counted for the smaller of the two.  Of equal sets in
    a slice only that of the smallest id is listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rare, usual, listed = [], [], []
            sets = _sets(batch.column("text"), words)
            seen = set()
            for i in batch.column("doc_id").to_numpy().argsort(kind="stable").tolist():
                s = sets[i]
                key = s.tobytes()
                if key in seen:
                    continue
                seen.add(key)
                listed.append(i)
                last = np.zeros(len(s), bool)
                if len(common):
                    last = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s
                take = len(s) + (-len(s) * percent) // 100 - (-len(s) // SPARE)
                first = s[~last][:take]
                rare.append(signed(first))
                usual.append(signed(s[last][:take - len(first)]))
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(listed)), "rare": ragged(rare, pa.int64()),
                                   "usual": ragged(usual, pa.int64())})
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "doc_id long, rare array<long>, usual array<long>")


def _buckets(first: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(bucket, doc_id): each shingle's holders meet in the bucket of the smallest of them.

    Documents that share fewer of their first shingles than any similar pair
    would are left out: most only have a line or passage in common with others.
    A document also leaves its smallest buckets while these hold less than half
    of the shingles that a similar pair shares.  Two similar documents then
    leave less than all they share, so they still meet somewhere.  Only documents
    in ``classes``, the first of each kind of equal sets, are returned.
    """
    rare = first.select("doc_id", F.explode("rare").alias("shingle"))
    holders = Window.partitionBy("shingle")
    by_rare = rare.select("doc_id", F.min("doc_id").over(holders).alias("bucket"),
                          F.max("doc_id").over(holders).alias("other"))
    usual = first.select("doc_id", F.explode("usual").alias("shingle"))
    # At most COMMON_SHINGLES rows, so this side is small whatever the corpus.
    smallest = usual.groupBy("shingle").agg(F.min("doc_id").alias("bucket"), F.max("doc_id").alias("other"))
    by_usual = usual.join(F.broadcast(smallest), "shingle").select("doc_id", "bucket", "other")
    of_doc = Window.partitionBy("doc_id")
    shared = (by_rare.unionByName(by_usual).where("bucket < other").groupBy("doc_id", "bucket").count()
              .select("doc_id", "bucket", F.sum("count").over(of_doc).alias("shared"),
                      F.sum("count").over(of_doc.orderBy("count", "bucket")).alias("up_to_here")))
    needed = F.ceil(F.col("n_shingles") * percent / (100 * SPARE))
    return (shared.join(classes.select("doc_id", "n_shingles"), "doc_id")
            .where((F.col("shared") >= needed) & (2 * F.col("up_to_here") >= needed))
            .select("bucket", "doc_id", "n_shingles"))


def _joined_parts(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the documents of each (bucket, part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _parts(batches, words):
            pairs = np.array(similar_pairs(sets, percent), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": pa.array(ids[pairs[:, 0]]), "b": pa.array(ids[pairs[:, 1]])})
    return (rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(run, "a long, b long"))


def _parts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and shingle sets of each run of rows with one bucket and part."""
    key, ids, sets = None, [], []
    for batch in slices(batches):
        own = zip(batch.column("bucket").to_pylist(), batch.column("part").to_pylist(), strict=True)
        for now, doc_id, shingle_set in zip(own, batch.column("doc_id").to_pylist(),
                                            _sets(batch.column("text"), words), strict=True):
            if now != key and ids:
                yield np.array(ids, np.int64), sets
                ids, sets = [], []
            key = now
            ids.append(doc_id)
            sets.append(shingle_set)
    if ids:
        yield np.array(ids, np.int64), sets


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable by links, the document's
    own included.  ``words`` is the length of a shingle and ``percent`` the
    least Jaccard similarity of linked documents.
    """
    profiles = stored(_profiles(docs, words), "profiles")
    common = (profiles.where(F.size("repeated") > 0)
              .select(F.explode(F.arrays_zip("repeated", "holders")).alias("x"))
              .groupBy(F.col("x.repeated").alias("shingle")).agg(F.sum("x.holders").alias("holders"))
              .orderBy(F.desc("holders"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow())
    common = np.sort(np.asarray(common.column(0).combine_chunks()).view(np.uint64))

    classes = (profiles.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
               .groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    buckets = stored(_buckets(_first_shingles(docs, words, percent, common), classes, percent), "buckets")

    sizes = buckets.groupBy("bucket").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"), F.min("doc_id").alias("head"),
        F.max("doc_id").alias("last")).where("head < last").drop("last")
    placed = buckets.join(sizes, "bucket").select(
        "bucket", "head", "doc_id", "parts", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    # The smallest member joins every part, so near copies in different parts connect through it.
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = stored(placed.select("bucket", "doc_id", F.explode(
        F.when(F.col("doc_id") == F.col("head"), everywhere).otherwise(F.array("part"))).alias("part")), "dealt")
    # Most documents are in no bucket, so their texts stay where they are.
    compared = may_hold(dealt.select("doc_id"))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL").where(compared(F.col("doc_id")))
    links = stored(_joined_parts(dealt.join(texts, "doc_id"), words, percent), "links")

    split = placed.where("parts > 1")
    if not split.isEmpty():
        # Members that did not connect to the smallest one are compared with all other parts.
        found = connected(links)
        split = (split.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                 .withColumn("component", F.coalesce("component", "doc_id")))
        home = split.where("doc_id = head").select("bucket", F.col("component").alias("home"))
        apart = split.join(home, "bucket").withColumn("apart", F.col("component") != F.col("home"))
        links = links.unionByName(_across_parts(apart, texts, words, percent))

    reached = connected(links)
    members = (profiles.select("doc_id", "n_shingles", "set_key")
               .join(classes.select("set_key", F.col("doc_id").alias("id")), "set_key", "left")
               .join(reached, "id", "left"))
    return members.select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their group.

    Of rows that repeat an id one stays; rows without an id stay unless equal in text.
    """
    groups = stored(near_duplicates(docs).select("doc_id", "component_id"), "groups")
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only rows that may go are shuffled; all others are passed on as they are read.
    may_go = may_hold(extra.unionByName(repeated))
    no_id = "_text_without_id"
    doubtful = (docs.where(may_go(F.col("doc_id"))).join(extra, "doc_id", "left_anti")
                .withColumn(no_id, F.when(F.col("doc_id").isNull(), F.col("text")))
                .dropDuplicates(["doc_id", no_id]).select(docs.columns))
    return docs.where(~may_go(F.col("doc_id"))).unionByName(doubtful)


def _across_parts(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between parts of one bucket, for members marked ``apart``.

    Each pair of parts is a cell of its own that holds those members of both
    parts that can add a link: all of a part when the other has members apart.
    """
    cells = members.select(
        "bucket", "doc_id", "apart", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"),
        F.col("part").alias("own")).where("with <> own")
    cell = ["bucket", F.least("with", "own").alias("low"), F.greatest("with", "own").alias("high")]
    needed = cells.where("apart").select(*cell).distinct()
    rows = cells.select(*cell, "doc_id").join(needed, ["bucket", "low", "high"])
    rows = rows.select("bucket", "doc_id", F.xxhash64("low", "high").alias("part"))
    return _joined_parts(rows.join(texts, "doc_id"), words, percent)
