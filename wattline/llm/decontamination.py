"""Benchmark questions in documents, also with other numbers, names or units.

Numbers, units after numbers and capitalised names become placeholders, so a
question and its re-parameterised copy read the same.  Windows of such words
are joined by hash.  A match counts if its windows line up and every replaced
value of the question stands for one and the same value in the document.

A capitalised word that opens a sentence may be a name or not, so its windows
are read both ways.  Windows of mostly placeholders would match anything of
their shape; they are compared by their real words.

Defined cases: null and empty texts match nothing, as do questions of fewer
than five words.  Repeated documents and questions are reported once for each
pair of ids.  Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import WORD_CHARS, buffer_of, byte_table, hash_words, ragged, shingles, signed, slices, span_hashes, word_spans

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr ms w kw kwh v a hz percent "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
         "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
         "dollar dollars cent cents euro euros degree degrees").split()

SHORTEST = 5
_UNIT_HASHES = np.sort(hash_words(pa.array([" ".join(UNITS)])).hashes)
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)
_DIGITS, _UPPER, _SMALL = byte_table((0x30, 0x39)), byte_table((0x41, 0x5A)), byte_table((0x61, 0x7A))
_ENDERS = byte_table((0x0A, 0x0A), (0x21, 0x22), (0x2E, 0x2E), (0x3A, 0x3A), (0x3F, 0x3F))
_FILTER_BITS = 22


#: How a window is read: names only inside sentences, also where one opens, or no placeholders.
_PLAIN, _OPENERS, _LITERAL = range(3)
_LITERAL_MARK = np.uint64(0x9E3779B97F4A7C15)


def canonical(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word in a template, in one where openers are names, and as it is; and each text's first word."""
    data, offsets = buffer_of(texts)
    found = word_spans(data, offsets, WORD_CHARS)
    words = span_hashes(data, found.starts, found.ends)
    if not len(words):
        return words, words, words, found.first
    number = _DIGITS[data[found.starts]]
    follows = np.append(False, number[:-1])
    follows[found.first[:-1][found.first[:-1] < len(words)]] = False
    unit = follows & np.isin(words, _UNIT_HASHES)
    # A name is capitalised inside a sentence; words in capitals throughout are not names.
    ended = np.append(0, np.cumsum(_ENDERS[data]))
    opens = np.append(True, ended[found.starts[1:]] > ended[found.ends[:-1]])
    opens[found.first[:-1][found.first[:-1] < len(words)]] = True
    second = np.minimum(found.starts + 1, found.ends - 1)
    name = _UPPER[data[found.starts]] & _SMALL[data[second]]
    template = np.select([number, unit, name & ~opens], [_NUMBER, _UNIT, _NAME], words)
    return template, np.where(name & ~unit, _NAME, template), words, found.first


def _windows(texts: DataFrame, key: str, lengths: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Windows of template words: their hash, place and the values behind placeholders.

    With ``wanted``, flags by the low bits of a hash, only windows that pass it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            template, renamed, words, first = canonical(batch.column("text"))
            literal, fixed, openers = (np.append(0, np.cumsum(x)) for x in (
                template > _NAME, renamed > _NAME, renamed != template))
            ids, keys, places, kinds, values = [], [], [], [], []
            own = np.repeat(np.arange(batch.num_rows), np.diff(first))
            for n in lengths:
                if len(words) < n:
                    continue
                inside = own[n - 1:] == own[:len(own) - n + 1]
                plain = 2 * (literal[n:] - literal[:-n]) > n        # more words than placeholders
                opened = (openers[n:] > openers[:-n]) & (2 * (fixed[n:] - fixed[:-n]) >= n)
                for kind, read, good in ((_PLAIN, template, plain), (_OPENERS, renamed, opened), (_LITERAL, words, ~plain)):
                    hashes = shingles(read, n)
                    if kind == _LITERAL:
                        hashes ^= _LITERAL_MARK
                    good = good & inside
                    if wanted is not None:
                        good &= wanted[(hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)]
                    at = np.flatnonzero(good)
                    ids.append(own[at])
                    keys.append(hashes[at])
                    places.append(at - first[own[at]])
                    kinds.append(np.full(len(at), kind, np.int32))
                    values += [signed(words[i:i + n][read[i:i + n] <= _NAME]) for i in at]
            if ids:
                yield pa.record_batch({
                    key: batch.column(key).take(pa.array(np.concatenate(ids))),
                    "window": pa.array(signed(np.concatenate(keys))), "place": pa.array(np.concatenate(places)),
                    "kind": pa.array(np.concatenate(kinds)), "slots": ragged(values, pa.int64())})
    return texts.where(F.col(key).isNotNull()).select(key, "text").mapInArrow(
        run, f"{key} long, window long, place long, kind int, slots array<long>")


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 8, least: float = 0.3) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    Returns doc_id, item_id, ``share`` (of the item's windows that are in the
    document, in place) and ``changed`` (whether any number, name or unit
    differs).  ``words`` is the length of a window, less for shorter items;
    ``least`` is the smallest share reported.
    """
    size = F.size(F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)))
    items = benchmark.where("text IS NOT NULL").withColumn("length", F.least(size, F.lit(words))).where(
        F.col("length") >= SHORTEST)
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    sought = None
    for n in lengths:
        own = _windows(items.where(F.col("length") == n), "item_id", [n], None)
        sought = own if sought is None else sought.unionByName(own)
    if sought is None:
        sought = _windows(items, "item_id", [], None)
    sought = sought.distinct()
    # The filter's size is fixed, whatever the size of the benchmark.
    low = sought.select(F.col("window").bitwiseAND((1 << _FILTER_BITS) - 1).alias("low")).distinct().toArrow()["low"]
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[low.to_numpy()] = True

    # Shares are taken for plain windows alone, with openers as names, and with all windows: each kind
    # only adds matches, as windows that cannot match do not lower the share of the others.
    def upwards(kind: Column) -> Column:
        return F.explode(F.sequence(kind, F.lit(_LITERAL))).alias("level")
    totals = sought.select("item_id", "place", upwards(F.col("kind"))).groupBy("item_id", "level").agg(
        F.countDistinct("place").alias("windows"))
    there = sought.select("item_id", "window", F.col("place").alias("item_place"), F.col("kind").alias("item_kind"),
                          F.col("slots").alias("item_slots"))
    pairs = _windows(docs, "doc_id", lengths, wanted).join(there, "window").select(
        "doc_id", "item_id", "item_place", (F.col("place") - F.col("item_place")).alias("shift"), "item_slots", "slots",
        upwards(F.greatest("kind", "item_kind")))
    lined_up = pairs.groupBy("doc_id", "item_id", "shift", "level").agg(
        F.countDistinct("item_place").alias("found"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"))
    from_values = F.array_distinct(F.transform("values", lambda v: v["item_slots"]))
    consistent = lined_up.where(F.size(from_values) == F.size("values"))
    changed = F.exists("values", lambda v: v["item_slots"] != v["slots"])
    return (consistent.join(totals, ["item_id", "level"]).withColumn("share", F.col("found") / F.col("windows"))
            .where(F.col("share") >= least).groupBy("doc_id", "item_id", "shift")
            .agg(F.max("share").alias("share"), F.max(changed).alias("changed"))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed").alias("changed")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
