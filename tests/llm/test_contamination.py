"""Passages of test items in documents, against a search of every window.  All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clickpath.llm import contamination


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain(text, items, words_each):
    """Numbers of the words in any window of an item, and the ids of those items."""
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        known = _words(item)
        size = min(words_each, len(known))
        windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(name or "")
    return len(words), len(hit), sorted(names)


def _tables(spark, texts, items):
    docs = spark.createDataFrame([(i, text, "taken") for i, text in enumerate(texts)], "doc_id long, text string, hits string")
    return docs, spark.createDataFrame(items, "item_id string, text string, doc_id string")


@pytest.mark.parametrize("at_once", [200_000, 12])
def test_hits_equal_a_search_of_every_window(spark, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "WORDS_AT_ONCE", at_once)
    rng = random.Random(2)
    vocabulary = ["a", "B", "c,", "é", "Éa", "d-e", "7"]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.randint(1, 15))), "x") for k in range(12)]
    items += [("i3", "a a a B B", "x"), (None, "7 7 7 7", "x"), ("empty", "", "x"), ("null", None, "x"), ("marks", "?!", "x")]
    texts = [None, "", "...", "a", "x" * 20_000, "a b " * 3_000] + [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(200)]
    docs, table = _tables(spark, texts, items)
    found = docs.select("doc_id", contamination.item_hits(F.col("text"), table, words_each=4).alias("found"))
    rows = found.select("doc_id", "found.*", contamination.words_hit(F.col("found.hits")).alias("n_hit")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["n_words"], row["n_hit"], sorted({hit["item"] for hit in row["hits"]})) == _plain(text, [item[:2] for item in items], 4)
        for hit in row["hits"]:
            assert _words(text[hit["start"] : hit["end"]]) == _words(text)[hit["first"] : hit["last"] + 1]


def test_no_items_and_no_documents(spark):
    docs, items = _tables(spark, ["some words"], [])
    assert docs.select(contamination.item_hits(F.col("text"), items)["hits"].alias("h")).first()["h"] == []
    docs, items = _tables(spark, [], [("i", "some words", "x")])
    assert docs.select(contamination.item_hits(F.col("text"), items).alias("h")).count() == 0
