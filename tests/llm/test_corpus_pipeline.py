"""Stages of the corpus preparation on rows whose ids are missing or occur twice.

All texts and addresses here are made up for the tests.
"""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(key, text, "en", "web", len(text or "")) for key, text in rows], SCHEMA).repartition(3)


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    story, other, third = "the river walks past a quiet stone", "nine lamps burn over the empty harbour", "her brother sold eleven green umbrellas"
    docs = _docs(spark, [(None, story), (7, other), (7, other), (7, third), (None, third), (9, other), (3, other)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row["text"], row["doc_id"]) for row in kept.collect()) == [(third, 7), (other, 3), (story, None)]


def test_each_row_is_masked_by_its_own_spans(spark):
    docs = _docs(spark, [(None, "write to ann@example.org"), (5, "ask bob@example.org now"), (5, "nothing to hide in this row"), (5, None)])
    masked = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns
    found = sorted(((row["doc_id"], row["text"], row["n_chars"]) for row in masked.collect()), key=str)
    assert found == [(5, "ask [email] now", 15), (5, "nothing to hide in this row", 27), (5, None, None), (None, "write to [email]", 16)]


def test_columns_named_like_those_of_the_stages(spark):
    docs = _docs(spark, [(1, "write to ann@example.org"), (2, "write to ann@example.org")])
    for name in ("spans", "row_number", "row", "base", "component_id", "fingerprint"):
        docs = docs.selectExpr("*", f"concat('kept ', doc_id) AS {name}")
    kept = corpus_pipeline.mask_personal_data(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert [tuple(row)[:2] + tuple(row)[5:] for row in kept.collect()] == [(1, "write to [email]", *["kept 1"] * 6)]
