"""What becomes of documents planted in a corpus.  Their texts, and the credential, are made up for the test."""

import os
import random

import pytest

import corpus_pipeline

FIRST = 10_000_000


@pytest.fixture(scope="module")
def stages(spark, sf001, tmp_path_factory):
    """The documents after each stage, and how the last ones are packed."""
    base = str(tmp_path_factory.mktemp("corpus"))
    given = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    words = sorted({w for r in given.where("lang = 'en'").limit(50).collect() for w in r.text.split() if w.isalpha()})
    rng = random.Random(9)

    def prose(n=120):
        return " ".join(rng.choices(words, k=n))
    original, twice = prose(), prose()
    planted = {
        0: original, 1: original, 2: original + " more", 3: prose(), 4: twice,
        5: f"{prose(40)} {benchmark.orderBy('item_id').first().text} {prose(40)}",
        6: f"{prose(60)} password = hunter2hunter2 {prose(60)}",
        7: "λόγος και μύθος στην αρχαία ελληνική σκέψη " * 10, 8: None, 9: "12 34 56",
    }
    rows = [(FIRST + i, t, "en" if t else None, "planted", len(t or "")) for i, t in planted.items()]
    rows.append((FIRST + 4, twice, "en", "planted", len(twice)))            # a repeated id
    docs = given.unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
                             .select(given.columns))
    benchmark.write.parquet(os.path.join(base, "benchmark.parquet"))
    out, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, base), name.replace(" ", "_"))
        assert name == "packing" or docs.columns == columns
        out[name] = docs
    return planted, out


def kept(docs):
    return sorted(r.doc_id - FIRST for r in docs.where(f"doc_id >= {FIRST}").select("doc_id").collect())


def test_each_stage_drops_what_it_is_for(stages):
    _, out = stages
    assert kept(out["language identification"]) == [0, 1, 2, 3, 4, 4, 5, 6]
    assert kept(out["near duplicates"]) == [0, 3, 4, 5, 6]
    assert kept(out["benchmark decontamination"]) == [0, 3, 4, 6]
    assert kept(out["secret scan"]) == [0, 3, 4, 6]


def test_only_the_secret_is_masked(stages):
    planted, out = stages
    clean = {r.doc_id - FIRST: r for r in out["secret scan"].where(f"doc_id >= {FIRST}").collect()}
    assert clean[6].text == planted[6].replace("password = hunter2hunter2", "[SECRET]")
    assert clean[6].n_chars == len(clean[6].text)
    assert all(clean[i].text == planted[i] for i in (0, 3, 4))


def test_all_that_is_left_is_packed_once(stages):
    _, out = stages
    pieces = out["packing"].groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in out["secret scan"].select("doc_id").collect()}
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in pieces)
