"""The operators of this package applied to the tables of a data folder.

Each function takes a session and the folder, reads the whole table and
returns the operator's result, with long values shown as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import (
    alignment,
    byte_bpe,
    contamination,
    fill_in_middle,
    licenses,
    main_text,
    mixing,
    personal_data,
    quality_rules,
    simhash,
    token_counts,
    top_k,
    toxicity,
)
from clickpath.sources.tables import table_path

#: Target weights of the languages in the mix, by expected tokens.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the bytes decoded from them, as digests."""
    found = byte_bpe.round_trip(F.col("text"), byte_bpe.rank_file()).alias("found")
    return _read(spark, sf_dir, "documents").select("doc_id", found).select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram tokens of every document."""
    docs = _read(spark, sf_dir, "documents")
    return docs.select("doc_id", token_counts.count_tokens(F.col("text"), token_counts.piece_file()).alias("n_tokens"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_rules.quality_verdicts(_read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the class of documents with close ones."""
    found = simhash.near_duplicates(_read(spark, sf_dir, "documents"), words_each=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _read(spark, sf_dir, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return licenses.licence_matches(_read(spark, sf_dir, "documents"))


def language_model(spark: SparkSession, sf_dir: str) -> mixing.DomainModel:
    """Language classifier trained on the labelled documents of good quality."""
    docs = _read(spark, sf_dir, "documents")
    good = _read(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return mixing.train_on(docs, docs.select("doc_id", "lang").join(good, "doc_id"), domain="lang")


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate of every document in a mix of languages with the target weights."""
    model = language_model(spark, sf_dir)
    rates = mixing.document_rates(_read(spark, sf_dir, "documents"), model, LANGUAGE_WEIGHTS)
    shares = [F.col("shares")[k].alias(f"share_{name}") for k, name in enumerate(model.domains)]
    return rates.select("doc_id", F.col("tokens").alias("n_tokens"), *shares, "rate", "copies")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document."""
    found = personal_data.find_personal_data(_read(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), base, personal_data.joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _read(spark, sf_dir, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicSpans:
    """Field trained on labelled documents, without the fifth held out for tests."""
    labels = _read(spark, sf_dir, "labels").where(~_held_out())
    return toxicity.train_on(_read(spark, sf_dir, "documents"), labels)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, and where its toxic words are."""
    model = toxicity_model(spark, sf_dir)
    found = _read(spark, sf_dir, "documents").select("doc_id", _held_out().alias("held_out"), model.find(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )


def fill_in_middle_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in its fill-in-middle form, and the text restored from it, as digests."""
    docs = _read(spark, sf_dir, "documents")
    found = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("found"))
    back = fill_in_middle.restore(F.col("found.text"), F.col("found.form"))
    return found.select("doc_id", "found", back.alias("back")).select(
        "doc_id",
        "found.n",
        "found.form",
        "found.prefix_chars",
        "found.middle_chars",
        F.col("found.sha256").alias("output_sha256"),
        F.col("back.sha256").alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document by two tokenizers, and how well the aligned ones correspond."""
    found = alignment.aligned(F.col("text"), byte_bpe.rank_file(name="byte_bpe_50k.tiktoken"), token_counts.piece_file())
    rows = _read(spark, sf_dir, "documents").select("doc_id", found.alias("found"))
    groups = F.when(F.col("found.groups") == "", "").otherwise(F.sha2("found.groups", 256))
    return alignment.with_link_counts(
        rows.select("doc_id", "found.n_a", "found.n_b", "found.n_groups", groups.alias("groups_sha256"), "found.links")
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test items whose passages occur in the documents."""
    found = contamination.item_hits(F.col("text"), _read(spark, sf_dir, "benchmark"))
    docs = _read(spark, sf_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda hit: hit["item"])))
    return docs.withColumn("items", items).select(
        "doc_id",
        "n_words",
        contamination.words_hit(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
