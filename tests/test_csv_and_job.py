"""CSV exports in, CSV reports out, and the batch job end to end."""

import os

import pytest


from clickpath.plans import job as JOB


CLICKS_A = (
    "userId,eventId,eventTime,eventType,attributes\r\n"
    'mia,m-open,2026-03-09 7:15:00,app_open,"{{""campaign_id"": ""snow"", ""channel_id"": ""Posters, Trams""}}"\r\n'
    'mia,m-buy,2026-03-09 7:20:30,purchase,"{{""purchase_id"": ""sled""}}"\r\n'
    "mia,m-close,2026-03-09 7:31:00,app_close,\r\n"
    "noa,n-open,some day,app_open,"
)
# Same kind of file with its columns in another order and a quoted line break.
CLICKS_B = (
    "eventType,userId,attributes,eventId,eventTime\r\n"
    'app_open,oli,"{{""campaign_id"": ""thaw"",\r\n ""channel_id"": "" Town Crier ""}}",o-open,2026-03-09 22:40:00\r\n'
    'purchase,oli,"{{""purchase_id"": ""boots""}}",o-buy,2026-03-09 22:41:10\r\n'
    "app_close,oli,,o-close,2026-03-09 22:59:59"
)
PURCHASES = (
    "purchaseId,purchaseTime,billingCost,isConfirmed\r\n"
    "sled,2026-03-09 8:00:00,64.75,TRUE\r\n"
    "boots,2026-03-10 0:10:00,81,false\r\n"
    "scarf,2026-03-11 9:09:09,15,TRUE"
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def exports(workdir):
    clicks, purchases = os.path.join(workdir, "clicks"), os.path.join(workdir, "purchases")
    _write(clicks, "a.csv", CLICKS_A)
    _write(clicks, "b.csv", CLICKS_B)
    _write(purchases, "p.csv", PURCHASES)
    return clicks, purchases


def test_job_end_to_end_and_rerun(spark, exports, workdir):
    out_c, out_h = os.path.join(workdir, "top_campaigns"), os.path.join(workdir, "top_channel")
    args = ["--clickstream-path", exports[0], "--purchases-path", exports[1],
            "--output-top-campaign-path", out_c, "--output-top-channel-path", out_h]
    ns = JOB.parse_args(args)
    assert ns.output_save_mode == "overwrite"
    for _ in range(2):
        JOB.run(spark, ns.clickstream_path, ns.purchases_path, out_c, out_h, ns.output_save_mode)
        rows = sorted(tuple(r) for r in JOB.read_reports(spark, out_c, out_h).collect())
        assert rows == [
            ("top_campaigns", "snow", None, 64.75, 1),
            ("top_channel", "snow", "Posters, Trams", None, 1),
            ("top_channel", "thaw", " Town Crier ", None, 1),
        ]
