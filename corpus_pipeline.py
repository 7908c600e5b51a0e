"""Corpus preparation: from raw documents to token ids for training.

The stages run in order, each over all rows that the one before has kept:
toxic documents go, one document of each group of near duplicates stays,
personal data is masked, documents are repeated to reach the target weights of
the languages, and the texts become token ids.  Between stages the rows are
written to the shared checkpoint folder, so a lost executor costs at most the
work of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.lineage import ensure_checkpoint_dir
from clickpath.llm import byte_bpe, mixing, personal_data, simhash
from clickpath.llm import queries as Q
from clickpath.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = Q.toxicity_model(spark, sf_dir)
    return docs.where(model.find(F.col("text"))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of close fingerprints: the one with the smallest id.

    Ids may be missing or occur twice, so rows are told apart by a number of
    their own.  The numbered rows are written once, as the numbers could come
    out differently when the input is read again.
    """
    path = os.path.join(ensure_checkpoint_dir(spark), f"numbered-{uuid.uuid4().hex}")
    docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_number")).write.parquet(path)
    rows = spark.read.parquet(path)
    ids = rows.select("row_number", "row.doc_id")
    classes = simhash.near_duplicates(rows.select("row_number", "row.text"), key="row_number", words_each=3, max_bits=2)
    # A missing id comes after all others.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = classes.join(ids, "row_number").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_number"), "row_number", "left_semi").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with every span of personal data replaced by its kind."""
    # The whole row goes along with its spans, as ids may be missing or occur twice.
    found = personal_data.find_personal_data(docs.select(F.struct(*docs.columns).alias("row"), "text"), key="row")
    text = personal_data.masked(F.col("row.text"), F.col("spans"))
    masked = found.select(F.col("row").withField("text", text).alias("row"))
    return masked.select(F.col("row").withField("n_chars", F.length("row.text").cast("long")).alias("row")).select("row.*").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated until the languages have their target weights; every document stays at least once."""
    return mixing.mixed(docs, Q.language_model(spark, sf_dir), Q.LANGUAGE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), byte_bpe.rank_file()).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_languages),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each writes its rows and the next reads them."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
