"""Fill-in-middle forms against a plain version, and back.  All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from clickpath.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "one line", "a\nb\n", "a\n\n\nb", "with <S> inside", "tail <", "M>\n<P", "日本\né😀\r\nz", "x" * 30_000, "l\n" * 5_000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "taken", 1) for i, text in enumerate(texts)], "doc_id long, text string, form string, n int")


def _plain(key, text):
    """Form, prefix, middle and output by slicing the list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(n % (len(lines) + 1) for n in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_slices_and_restore_the_text(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(["a ", "b", "\n", "<", "P", ">", "é"], k=rng.randint(0, 40))) for _ in range(300)]
    found = _docs(spark, texts).select("doc_id", fim.fill_in_middle(F.col("text"), F.col("doc_id")).alias("f"))
    found = found.select("*", fim.restore(F.col("f.text"), F.col("f.form")).alias("back")).collect()
    for row in found:
        text, made, back = texts[row["doc_id"]], row["f"], row["back"]
        assert (made["n"], made["form"], made["prefix_chars"], made["middle_chars"], made["text"]) == _plain(row["doc_id"], text)
        assert made["sha256"] == hashlib.sha256(made["text"].encode()).hexdigest()
        assert back["text"] == (text or "") and back["sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert {row["f"]["form"] for row in found} == {"plain", "psm", "spm"}


def test_shares_units_and_sentinels_of_the_caller(spark):
    docs = _docs(spark, [f"word {i} of a text" for i in range(400)])
    made = fim.fill_in_middle(F.col("text"), F.col("doc_id"), percent=50, suffix_first_percent=0, units=r"\S+\s*", sentinels=("[a]", "[b]", "[c]"))
    rows = docs.select("text", made.alias("f")).collect()
    forms = [row["f"]["form"] for row in rows]
    assert 150 < forms.count("plain") < 250 and "spm" not in forms
    assert all(row["f"]["n"] == 5 and (row["f"]["text"] == row["text"] or row["f"]["text"].startswith("[a]")) for row in rows)


def test_rows_without_a_key_and_empty_tables(spark):
    docs = _docs(spark, ["a\nb\nc"]).withColumn("doc_id", F.lit(None).cast("long"))
    made = fim.fill_in_middle(F.col("text"), F.col("doc_id"))
    assert docs.select(fim.restore(made["text"], made["form"])["text"].alias("t")).first()["t"] == "a\nb\nc"
    assert _docs(spark, []).select(made.alias("f")).count() == 0


@pytest.mark.parametrize("form", fim.ORDERS)
def test_inverse_orders(form):
    order = fim.ORDERS[form]
    assert fim.arranged(fim.arranged([*"abcdef"], order), fim.inverse(order)) == [*"abcdef"]
