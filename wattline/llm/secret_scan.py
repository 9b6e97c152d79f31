"""Secrets in text: known credential formats, and strings too random to be prose.

Everything here is a column expression, so a scan needs no shuffle and no
Python on the executors.  Positions count code points from 0; ends are exclusive.

Defined cases: null text is scanned as empty text, which holds no secret.
Repeated rows are scanned each on their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.arrays import bound, running


class Format(NamedTuple):
    """A credential format: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


class CharacterClass(NamedTuple):
    """Strings of one alphabet whose entropy over ``window`` characters reaches ``bits`` per character."""

    kind: str
    alphabet: str
    pattern: str
    window: int
    bits: float


FORMATS = (
    Format("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20),
    Format("hex", r"[0-9a-f]{24,}", 0, 24),
)

HEX = "0123456789abcdefABCDEF"
BASE64 = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
#: Candidates hold a digit and a letter, as plain long words and long numbers are no secrets.
CLASSES = (
    CharacterClass("random_hex", HEX,
                   r"(?<![A-Za-z0-9+/_-])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_-])", 20, 2.8),
    CharacterClass("random_base64", BASE64,
                   r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 24, 3.9),
)

#: Strings that look random but are public: UUIDs, documentation keys, alphabets.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|placeholder|dummy",
    r"(?i)0123456789|abcdefgh",
)

#: Strings that may be paths, and what tells a random segment from words, dates and numbers.
PATH = r"/[A-Za-z0-9_-]+/[A-Za-z0-9_-]+/"
MIXED = r"[0-9][A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z]|[A-Za-z0-9]{24}"


#: Characters of a string or text that are worked off together.
_PIECE = 256
_PAGE = 1 << 14


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Start, length, whole match and one group of each match, found left to right.

    Splitting at the pattern gives the text between matches, whose lengths and
    those of the matches add up to every position.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda m: (F.length(m["before"]) + F.length(m["found"])).cast("long"))
        return bound(running(lengths, lambda end, length: end + length), lambda ends: F.transform(parts, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m["found"])).cast("int").alias("start"), m["found"].alias("found"), m["part"].alias("part"))))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,found:string,part:string>>")
    # What follows the last match is no match.
    return F.when(text.rlike(pattern), bound(F.filter(parts, lambda m: m["found"].isNotNull()), placed)).otherwise(none)


def _reach(known: Column, others: Column, upto: Callable[[Column], Column]) -> Column:
    """For each of ``others`` the largest end of the ``known`` spans that start at or before ``upto`` of it.

    Both are put in one order and passed through once.
    """
    events = F.array_sort(F.concat(
        F.transform(known, lambda k: F.struct((2 * k["start"]).cast("long").alias("at"), F.lit(-1).alias("other"),
                                              k["end"].cast("long").alias("end"))),
        F.transform(others, lambda o, i: F.struct((2 * upto(o) + 1).cast("long").alias("at"), i.alias("other"),
                                                  F.lit(0).cast("long").alias("end")))))

    def by_other(events: Column) -> Column:
        reached = running(F.transform(events, lambda e: e["end"]), F.greatest)
        found = F.filter(F.arrays_zip(events.alias("event"), reached.alias("reach")), lambda e: e["event"]["other"] >= 0)
        return F.transform(F.array_sort(F.transform(found, lambda e: F.struct(e["event"]["other"], e["reach"].alias("reach")))),
                           lambda e: e["reach"])
    return bound(events, by_other)


def _span(start: Column, end: Column, rank: int, kind: str) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                    end.cast("int").alias("end"))


def _random_part(found: Column, kind: CharacterClass) -> Column:
    """First start and last end of the windows whose entropy reaches the class's bits; null if none does.

    Long strings are scored piece by piece, each with the start of the next, so that every
    window lies in one piece.  Pieces between the first and the last with such a window are
    not scored, nor are those with fewer different characters than that entropy takes.
    """
    least = math.ceil(2 ** kind.bits)

    def ends(pieces: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(pieces) - 1)
        # Forwards up to the first such window, then backwards to the last one.
        way = F.concat(F.transform(places, lambda k: F.struct(k.alias("k"), F.lit(True).alias("forwards"))),
                       F.transform(F.reverse(places), lambda k: F.struct(k.alias("k"), F.lit(False).alias("forwards"))))

        def step(state: Column, at: Column) -> Column:
            k = at["k"]
            piece = F.concat(F.get(pieces, k), F.substring(F.coalesce(F.get(pieces, k + 1), F.lit("")), 1, kind.window - 1))
            wanted = F.when(at["forwards"], state["first"] < 0).otherwise(~state["done"] & (k > F.floor(state["first"] / _PIECE)))
            varied = F.size(F.array_distinct(F.split(piece, ""))) >= least
            return bound(F.when(wanted & varied, _random_windows(piece, kind)), lambda part: F.when(part.isNull(), state).otherwise(
                F.struct(F.when(at["forwards"], k * _PIECE + part["first"]).otherwise(state["first"]).alias("first"),
                         (k * _PIECE + part["last"]).alias("last"), (~at["forwards"]).alias("done"))))
        return F.aggregate(way, F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"), F.lit(False).alias("done")), step,
                           lambda s: F.when(s["first"] >= 0, F.struct(s["first"].alias("first"), s["last"].alias("last"))))
    return bound(F.regexp_extract_all(found, F.lit(f".{{1,{_PIECE}}}"), F.lit(0)), ends)


def _random_windows(piece: Column, kind: CharacterClass) -> Column:
    """The same for a short string.

    With counts c of the characters in a window of n, entropy is
    log2(n) - sum(c * log2(c)) / n.  Moving the window changes two counts, so
    the sum is kept up to date instead of being computed for every window.
    """
    n = kind.window
    alphabet = kind.alphabet + " "          # blanks stand for parts of paths
    empty = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    # What a character adds to the sum when c others like it are in the window.
    weights = [c * math.log2(c) if c else 0.0 for c in range(n + 2)]
    added = F.array(*[F.lit(b - a) for a, b in zip(weights, weights[1:], strict=False)])
    # Character i enters at event 2i; the one that leaves the window then goes at event 2i + 1.
    events = F.sequence(F.lit(0), 2 * F.length(piece) - 1)

    def step(state: Column, event: Column) -> Column:
        i = F.floor(event / 2).cast("int")
        enters = event % 2 == 0
        place = F.when(enters, i).otherwise(i - (n - 1))
        code = F.instr(F.lit(alphabet), F.substr(piece, place + 1, F.lit(1)))
        moved = bound(F.struct(code.alias("code"), F.element_at(state["counts"], code).alias("old")), lambda c: bound(
            F.when(enters, state["total"] + F.get(added, c["old"])).otherwise(state["total"] - F.get(added, c["old"] - 1)),
            lambda total: after(state, i, enters, c["code"], c["old"], total)))
        return F.when(place < 0, state).otherwise(moved)

    def after(state: Column, i: Column, enters: Column, code: Column, old: Column, total: Column) -> Column:
        hot = enters & (i >= n - 1) & (math.log2(n) - total / n >= kind.bits)
        return F.struct(
            F.concat(F.slice(state["counts"], F.lit(1), code - 1), F.array(old + F.when(enters, 1).otherwise(-1)),
                     F.slice(state["counts"], code + 1, F.lit(len(alphabet)))).alias("counts"),
            total.alias("total"),
            F.when(hot & (state["first"] < 0), i - (n - 1)).otherwise(state["first"]).alias("first"),
            F.when(hot, i + 1).otherwise(state["last"]).alias("last"))
    return F.aggregate(events, empty, step, lambda s: F.when(
        s["first"] >= 0, F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def _known_spans(text: Column, rank: int, f: Format) -> Column:
    matches = F.filter(_matches(text, f.pattern, f.group), lambda m: F.length(m["part"]) >= f.least)
    return F.transform(matches, lambda m: _span(m["start"], m["start"] + F.length(m["found"]), rank, f.kind))


def _without_path(found: Column, is_allowed: Callable[[Column], Column]) -> Column:
    """A string with blanks in place of the segments of a path that are words, numbers or allowed.

    A slash is also a character of random strings, so the other segments stay.
    """
    segments = F.transform(F.split(found, "/", -1), lambda s: F.when(
        F.regexp_like(s, F.lit(MIXED)) & ~is_allowed(s), s).otherwise(F.repeat(F.lit(" "), F.length(s))))
    return F.when(F.regexp_like(found, F.lit(PATH)), F.array_join(segments, "/")).otherwise(found)


def _random_spans(text: Column, known: Column, rank: int, kind: CharacterClass, allowed: tuple[str, ...]) -> Column:
    patterns = F.array(*map(F.lit, allowed)) if allowed else F.array().cast("array<string>")

    def is_allowed(found: Column) -> Column:
        return F.exists(patterns, lambda pattern: F.regexp_like(found, pattern))

    def unknown(found: Column) -> Column:
        """Strings that are not wholly inside a known span, which would hide anything found in them."""
        reach = _reach(known, found, lambda m: m["start"])
        return bound(reach, lambda reach: F.filter(found, lambda m, i: F.get(reach, i) < m["start"] + F.length(m["found"])))
    candidates = F.filter(bound(_matches(text, kind.pattern, 0), unknown), lambda m: ~is_allowed(m["found"]))
    scored = F.transform(candidates, lambda m: F.struct(
        m["start"].alias("start"), _without_path(m["found"], is_allowed).alias("found")))
    parts = F.transform(scored, lambda m: F.struct(
        m["start"].alias("start"), m["found"].alias("found"), _random_part(m["found"], kind).alias("part")))

    def span(p: Column) -> Column:
        # What is left of a path at either end is no part of the secret.
        first, last = p["part"]["first"], p["part"]["last"]
        inside = F.substr(p["found"], first + 1, last - first)
        before, after = (F.length(F.regexp_extract(x, r"^/*+ [/ ]*+", 0)) for x in (inside, F.reverse(inside)))
        return _span(p["start"] + first + before, p["start"] + last - after, rank, kind.kind)
    return F.transform(F.filter(parts, lambda p: p["part"].isNotNull()), span)


def find_secrets(docs: DataFrame, formats: tuple[Format, ...] = FORMATS,
                 classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Columns ``row``, the input row, and ``secrets``: spans (start, rank, kind, end) by start.

    Spans of ``formats`` come as they are.  Strings of ``classes`` are added
    where they are random enough, match nothing in ``allowed`` and lie in no
    span of a format.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = (docs.select(F.struct("*").alias("row"))
             .withColumn("known", F.concat(*[_known_spans(text, i, f) for i, f in enumerate(formats)]))
             .withColumn("random", F.concat(*[_random_spans(text, F.col("known"), i, c, allowed)
                                              for i, c in enumerate(classes, len(formats))])))
    reach = _reach(F.col("known"), F.col("random"), lambda r: r["end"] - 1)
    added = bound(reach, lambda reach: F.filter("random", lambda r, i: F.get(reach, i) <= r["start"]))
    return found.select("row", F.array_sort(F.concat("known", added)).alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret of ``text`` by a mark; other columns and null texts stay."""
    text = F.col("row.text")

    def clean(page: Column, start: Column) -> Column:
        """A page of the text; a secret is marked where it starts."""
        end = start + F.length(page)
        own = F.filter("secrets", lambda s: (s["start"] < end) & (s["end"] > start))

        def step(state: Column, s: Column) -> Column:
            return F.struct(
                F.greatest(state["at"], s["end"]).alias("at"),
                F.when(s["start"] >= state["at"], F.concat(
                    state["out"], F.substr(page, state["at"] - start + 1, s["start"] - state["at"]), F.lit(mark)))
                .otherwise(state["out"]).alias("out"))
        return F.aggregate(own, F.struct(start.alias("at"), F.lit("").alias("out")), step,
                           lambda s: F.concat(s["out"], F.substr(page, s["at"] - start + 1, F.length(page))))
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))
    cleaned = F.array_join(F.transform(pages, lambda page, k: clean(page, k * _PAGE)), "")
    return find_secrets(docs).select(F.col("row").withField(
        "text", F.when(F.size("secrets") > 0, cleaned).otherwise(text)).alias("row")).select("row.*")


def secret_digest(docs: DataFrame, formats: tuple[Format, ...] = FORMATS) -> DataFrame:
    """Per document: how many secrets of each format, a hash of their spans, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"), formats)

    def of_rank(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("secrets", lambda s: s["rank"] < len(formats))
    counts = [of_rank(rank).alias(f"n_{f.kind}") for rank, f in enumerate(formats)]
    return found.select("row.doc_id", *counts, F.sha2(joined_spans(known).cast("binary"), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
