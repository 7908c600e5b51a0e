"""The marketing batch job and its command line.

Reads exported click and ledger CSV folders, attributes purchases by the
interval rule, and writes the top-campaign and top-channel reports as CSV
folders.  The fact table is computed once (written to the checkpoint folder)
and feeds both reports.  With the default ``overwrite`` mode a rerun after a
stop replaces both folders with the same content.

Run it with ``spark-submit --py-files clickpath.zip clickpath/plans/job.py
--clickstream-path ...`` or ``python -m clickpath.plans.job ...``.
"""

from __future__ import annotations

import argparse
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from clickpath.functions.lineage import cut_lineage, ensure_checkpoint_dir
from clickpath.operators import reports as R
from clickpath.operators.attribution import attributed_purchases
from clickpath.sources import csv_files as CSV

TOP_CAMPAIGNS_REPORT = StructType(
    [StructField("campaignId", StringType()), StructField("revenue", DoubleType()), StructField("rate", IntegerType())]
)
TOP_CHANNEL_REPORT = StructType(
    [
        StructField("channelId", StringType()),
        StructField("campaignId", StringType()),
        StructField("channelRate", IntegerType()),
    ]
)
REPORT_ROWS = ["report", "campaignId", "channelId", "revenue", "rank"]


def write_reports(facts: DataFrame, top_campaigns_path: str, top_channel_path: str, mode: str = "overwrite") -> None:
    """Write both reports from one fact table."""
    facts = cut_lineage(facts)
    CSV.write_report_csv(R.top_campaigns(facts), top_campaigns_path, mode)
    CSV.write_report_csv(R.top_channel_per_campaign(facts), top_channel_path, mode)


def run(
    spark: SparkSession,
    clickstream_path: str,
    purchases_path: str,
    top_campaigns_path: str,
    top_channel_path: str,
    mode: str = "overwrite",
) -> None:
    """The batch job: CSV exports in, two CSV report folders out."""
    clicks = CSV.read_clickstream_csv(spark, clickstream_path)
    ledger = CSV.read_purchases_csv(spark, purchases_path)
    write_reports(attributed_purchases(clicks, ledger, "interval"), top_campaigns_path, top_channel_path, mode)


def read_reports(spark: SparkSession, top_campaigns_path: str, top_channel_path: str) -> DataFrame:
    """Both report folders read back as ``report, campaignId, channelId, revenue, rank`` rows."""
    camp = CSV.read_report_csv(spark, top_campaigns_path, TOP_CAMPAIGNS_REPORT).select(
        F.lit("top_campaigns").alias("report"), "campaignId", F.lit(None).cast("string").alias("channelId"),
        "revenue", F.col("rate").alias("rank"),
    )
    chan = CSV.read_report_csv(spark, top_channel_path, TOP_CHANNEL_REPORT).select(
        F.lit("top_channel").alias("report"), "campaignId", "channelId",
        F.lit(None).cast("double").alias("revenue"), F.col("channelRate").alias("rank"),
    )
    return camp.unionByName(chan).select(*REPORT_ROWS)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs.

    It lies under the session's checkpoint folder, a shared location on a
    cluster.
    """
    return os.path.join(ensure_checkpoint_dir(spark), "clickpath-runs", f"{name}-{uuid.uuid4().hex}")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--clickstream-path", required=True)
    p.add_argument("--purchases-path", required=True)
    p.add_argument("--output-top-campaign-path", required=True)
    p.add_argument("--output-top-channel-path", required=True)
    p.add_argument("--output-save-mode", default="overwrite", choices=list(CSV.SAVE_MODES))
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("clickpath-marketing-job").getOrCreate()
    run(
        spark,
        args.clickstream_path,
        args.purchases_path,
        args.output_top_campaign_path,
        args.output_top_channel_path,
        args.output_save_mode,
    )


if __name__ == "__main__":
    main()
