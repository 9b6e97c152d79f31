"""Web archive records, and an audit that finds where two copies of archives differ.

Every record has a hash.  Records of one range of byte offsets form a node whose
hash covers its records in order; nodes of one wider range form the next node,
up to one root per archive.  Copies whose roots agree are equal.  Where they
differ, only the branches that differ are followed down to the damaged records.

Defined cases: a record is changed, missing from the copy or extra in it.
Records with the same archive and offset are compared as one set.  Null payloads
are empty.  Rows without archive or offset are left out, and an archive that one
side lacks is reported record by record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.staging import stored


def archive_records(pages: DataFrame, pages_per_archive: int = 500, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Pages (page_id, url, html) as WARC resource records: archive, offset, page_id and record.

    An archive holds the pages of one range of ids, one after another.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.md5(F.concat_ws("|", "page_id", "url"))
    uuid = F.concat_ws("-", *[F.substr(digest, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    archive = F.concat(F.lit("pages-"), F.floor(F.col("page_id") / pages_per_archive).cast("string"), F.lit(".warc"))
    before = Window.partitionBy("archive").orderBy("page_id", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    return (pages.where("page_id IS NOT NULL").select(archive.alias("archive"), "page_id", record.alias("record"))
            .withColumn("offset", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)).cast("long"))
            .select("archive", "offset", "page_id", "record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of the trees: archive, offset, and length and hash of the record."""
    payload = F.coalesce(F.col("record"), F.lit("").cast("binary"))
    return (records.where("archive IS NOT NULL AND offset IS NOT NULL")
            .select("archive", "offset", F.struct(F.length(payload).cast("long").alias("length"),
                                                  F.sha2(payload, 256).alias("digest")).alias("hash")))


def _nodes(children: DataFrame, width: Column | int) -> DataFrame:
    """Parents of nodes: one per archive and range of ``width`` places."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    return children.groupBy("archive", F.floor(F.col("offset") / width).cast("long").alias("offset")).agg(
        F.sha2(F.to_json(ordered), 256).alias("hash"))


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places whose hashes differ or that one side lacks."""
    both = ours.join(theirs.withColumnRenamed("hash", "other"), ["archive", "offset"], "full_outer")
    return both.where(~F.col("hash").eqNullSafe(F.col("other")))


def audit(original: DataFrame, copy: DataFrame, range_bytes: int = 1 << 18, fanout: int = 64) -> DataFrame:
    """Damaged records of a copy: archive, offset, problem, and length and hash on both sides.

    Both inputs have columns archive, offset and record.  A lowest node covers
    ``range_bytes`` of an archive, and each higher one ``fanout`` lower ones.
    """
    sides = [stored(record_hashes(records), "leaves") for records in (original, copy)]
    end = max((side.agg(F.max("offset")).first()[0] or 0) for side in sides)
    levels, width = [sides], range_bytes
    while True:
        levels.append([_nodes(side, width) for side in levels[-1]])
        end //= width
        if end == 0:
            break
        width = fanout
    widths = [range_bytes] + [fanout] * (len(levels) - 2)

    found = _differing(*levels[-1])
    for children, width in zip(reversed(levels[:-1]), reversed(widths), strict=True):
        branch = found.select("archive", F.col("offset").alias("above"))
        below = [side.withColumn("above", F.floor(F.col("offset") / width).cast("long"))
                 .join(branch, ["archive", "above"], "left_semi").drop("above") for side in children]
        if children is sides:
            below = [side.groupBy("archive", "offset").agg(F.array_sort(F.collect_list("hash")).alias("hash"))
                     for side in below]
        found = _differing(*below)
    problem = F.when(F.col("hash").isNull(), "extra").when(F.col("other").isNull(), "missing").otherwise("changed")
    return found.select("archive", "offset", problem.alias("problem"),
                        F.col("hash")[0]["length"].alias("length"), F.col("hash")[0]["digest"].alias("digest"),
                        F.col("other")[0]["length"].alias("copy_length"), F.col("other")[0]["digest"].alias("copy_digest"))
