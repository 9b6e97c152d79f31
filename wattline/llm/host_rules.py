"""Quality rules judged for whole hosts as well as for single documents.

A few simple rules tell running text from lists, menus and filler.  Each document is
measured once.  The share of documents that break a rule is then taken per host.
As a host with few documents has an uncertain share, it is drawn towards that of all
hosts, by a beta prior fitted to how much hosts differ.  Documents of a host whose
share stays too high go, even those that break no rule themselves.

Everything is a column expression or an aggregate: no Python runs on the executors,
and what is shuffled has one row per host and task.

Defined cases: null text is empty text, which has no words and fails.  Documents without
a host are judged by themselves.  Repeated rows are measured each on their own and all
count for their host.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.arrays import bound
from wattline.llm.staging import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Words of a passage that counts as repeated when it occurs again in the text.
WINDOW = 8

#: What documents should keep to: the fewest words, the largest shares of repeated words and
#: repeated lines and of symbols per word, and the bounds of the mean length of a word.
FEWEST_WORDS = 20
REPEATED_PERCENT = 30
DUPLICATE_LINES_PERCENT = 50
SYMBOLS_PERCENT = 10
WORD_LENGTH = (2, 12)
#: Share of failing documents from which a host is refused.
HOST_LIMIT = 0.5


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words which the text holds at least twice."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        return F.when(F.size(hashes) >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))

    def covered(found: Column) -> Column:
        in_order = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return bound(in_order, lambda s: _covered(F.filter(F.transform(s, lambda w, i: F.when(
            (F.get(s, i - 1)["hash"] == w["hash"]) | (F.get(s, i + 1)["hash"] == w["hash"]), w["at"])), lambda at: at.isNotNull())))
    found = bound(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.coalesce(bound(found, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0))


def _covered(starts: Column) -> Column:
    """Places covered by windows that begin at ``starts``."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(F.array_sort(starts), none, lambda s, at: F.struct(
        (at + WINDOW).alias("end"), (s["total"] + at + WINDOW - F.greatest(s["end"], at)).alias("total")), lambda s: s["total"])


def measures(text: Column) -> Column:
    """A text's counts: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Lines are those with a word; one that equals an earlier line is a duplicate.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def counts(words: Column) -> Column:
        return bound(lines, lambda own: F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))
    return bound(F.array_remove(F.split(text, f"{SPACE}+", -1), ""), counts)


def _hosts(judged: DataFrame) -> DataFrame:
    """Each host's share of failing documents (``host_rate``), drawn towards that of all hosts."""
    hosts = stored(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("failed"), 1)).alias("bad")), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"),
                      F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares")).first()
    if not total["n"]:
        return hosts.select("host", F.lit(0.0).alias("host_rate"))
    mean = total["bad"] / total["n"]
    chance = mean * (1 - mean)
    # Hosts differ by chance, too: only what is beyond that tells how far to trust their own shares.
    beyond = total["squares"] / total["n"] - mean * mean - chance * total["hosts"] / total["n"]
    weight = chance / beyond - 1 if beyond > 0 else float(total["n"])
    weight = min(max(weight, 1.0), float(total["n"]))
    return hosts.select("host", ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))


def judge(docs: DataFrame, host: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """One row per document: doc_id, the counts of :func:`measures`, base_failed, host_rate and kept.

    ``base_failed`` marks texts that are too short or too repetitive to be of use.  ``kept`` are
    the others, without those of hosts where more than ``host_limit`` of the documents break a rule.
    """
    measured = docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m")).select("doc_id", "host", "m.*")
    short_or_repeated = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    broken = (short_or_repeated | (100 * F.col("n_dup_lines") > DUPLICATE_LINES_PERCENT * F.col("n_lines"))
              | (100 * F.col("n_symbols") > SYMBOLS_PERCENT * F.col("n_words"))
              | ~F.col("word_chars").between(WORD_LENGTH[0] * F.col("n_words"), WORD_LENGTH[1] * F.col("n_words")))
    judged = stored(measured.withColumn("base_failed", short_or_repeated).withColumn("failed", broken), "measured")
    found = judged.join(stored(_hosts(judged), "host_rates"), "host", "left")
    refused = F.coalesce(F.col("host_rate") > host_limit, F.lit(False))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "host_rate", (~F.col("base_failed") & ~refused).alias("kept"))
