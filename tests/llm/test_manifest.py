"""Manifest roots, proofs and checks against a tree built in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from wattline.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node its siblings from the bottom up."""
    own, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, own, strict=True):
            path += [h for j, h in enumerate(nodes[i - i % 3:i - i % 3 + 3], i - i % 3) if j != i]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        own = [i // 3 for i in own]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    def source(row):
        return (row[1] is not None, (row[1] or "").encode())
    groups = [list(g) for _, g in groupby(sorted(rows, key=lambda r: (source(r), r[0])), key=source)]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return {r[0]: (leaf(r), subroot, root, sha("".join(path + rest)))
            for g, (subroot, paths), rest in zip(groups, trees, above, strict=True)
            for r, path in zip(g, paths, strict=True)}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")


@pytest.mark.parametrize("sizes", [[1], [3, 1, 2], [700, 1, 9, 243, 244], [4] * 30])
def test_equals_a_plain_tree(spark, sizes):
    names = [None, "", "z", "é", "Z", *[f"s{i}" for i in range(40)]]
    rows = [(i * 1000 + k, names[i], None if k % 5 else "pt", k, None if k == 2 else f"text\n{k}" * (k % 3))
            for i, n in enumerate(sizes) for k in range(n)]
    docs = documents(spark, rows[::-1]).withColumn("root", F.lit("another column"))
    found = manifest.manifest(docs)
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")),
                       manifest.folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == expected(rows) and len(got) == len(rows)
    assert all(r.again == r.root for r in got)


def test_an_altered_row_does_not_lead_to_the_root(spark):
    docs = documents(spark, [(i, "a", None, 1, "some text") for i in range(5)])
    altered = F.when(F.col("doc_id") == 3, "same text").otherwise(F.col("text"))
    copy = docs.withColumn("received", manifest.leaf_hash(*map(F.col, FIELDS[:4]), altered))
    found = manifest.manifest(copy, carry=["received"])
    wrong = found.where(manifest.folded(F.col("received"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "a", None, None, None), (7, "a", None, None, ""), (7, "a", None, None, ""), (None, None, None, None, None)]
    found = manifest.manifest(documents(spark, rows)).collect()
    assert len(found) == 4 and len({r.root for r in found}) == 1 and len({r.leaf for r in found}) == 3
    assert manifest.manifest(documents(spark, [])).isEmpty()
