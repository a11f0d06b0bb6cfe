"""Results stay whole and exact when one key holds a third of the rows."""

from pyspark.sql import functions as F

from regdesk.plans import mail, reconcile, scorecard


def test_hot_payment_key(spark):
    ledger = spark.range(0, 3000).select(
        (F.col("id") % 12 + 1).cast("int").alias("shard_no"),
        (F.col("id") % 250 + 1).alias("shareholder_no"),
        (F.col("id") % 12 + 1).cast("int").alias("dividend_no"),
        F.lit(None).cast("date").alias("payment_date"), F.lit(None).cast("int").alias("method_code"),
        F.lit(0).alias("paid"), F.lit(1).cast("bigint").alias("shares"), F.lit(1).cast("decimal(18,2)").alias("amount"))
    hot = (F.col("id") % 3 == 0)
    staging = spark.range(0, 30000).select(
        F.col("id").alias("staging_row"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 400 + 1).alias("sno"),
        F.when(hot, F.lit("1")).otherwise((F.col("id") % 14).cast("string")).alias("divno"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 90).cast("int")).alias("pay_date"),
        F.lit(None).cast("int").alias("matched"), F.lit("h").alias("holder_name"),
        F.lit(2).cast("decimal(18,2)").alias("amount"), F.lit(None).cast("string").alias("bank_ref"),
        F.concat(F.lit("batch_"), (F.col("id") % 3).cast("string")).alias("batch_file"))
    preview = reconcile.payment_preview(ledger, staging)
    led, stg = ledger.toPandas(), staging.toPandas()
    stg["d"] = stg["divno"].map(lambda t: int(t) if t.strip().isdigit() else None)
    counts = led.groupby(["shareholder_no", "dividend_no"]).size().to_dict()
    expected_matched = sum(counts.get((s, d), 0) for s, d in zip(stg["sno"], stg["d"]) if d is not None)
    expected_unmatched = sum(1 for s, d in zip(stg["sno"], stg["d"]) if d is None or (s, d) not in counts)
    got = {r["match_status"]: r["rows"] for r in reconcile.match_counts(preview).collect()}
    assert got == {"Matched": expected_matched, "Unmatched": expected_unmatched}
    new = reconcile.apply_payments(ledger, staging, 4)
    latest = stg[(stg["sno"] == 1) & (stg["d"] == 1)]["pay_date"].max()
    hot_rows = new.where("shareholder_no = 1 AND dividend_no = 1").collect()
    assert hot_rows and all(r["paid"] == 1 and r["payment_date"] == latest for r in hot_rows)
    assert new.count() == 3000


def test_hot_agent_and_hot_mail_path(spark):
    visits = spark.range(0, 30000).select(
        F.col("id").alias("visit_id"), F.lit(None).cast("string").alias("visit_ts"),
        (F.col("id") % 7).cast("double").alias("wait_min"), (F.col("id") % 5).cast("double").alias("serve_min"),
        F.when(F.col("id") % 3 == 0, F.lit("AGENT.ALPHA")).otherwise(F.lit("agent.bravo")).alias("username"),
        F.col("id").alias("agent_id"))
    cards = {r["username"]: r for r in scorecard.agent_scorecard(visits).collect()}
    assert cards["AGENT.ALPHA"]["resolved_cases"] == 10000 and cards["agent.bravo"]["resolved_cases"] == 20000
    # Made-up mailbox: a third of the attachments land on one path.
    messages = spark.range(0, 3000).select(
        F.col("id").alias("message_id"), F.lit("Your Scheduled Call Reports are ready").alias("subject"),
        F.lit("body").alias("body"),
        F.array(F.struct(F.when(F.col("id") % 3 == 0, F.lit("same.png")).otherwise(
            F.concat(F.lit("thismonth_"), F.lpad((F.col("id") % 28 + 1).cast("string"), 2, "0"), F.lit("06_x.csv"))
        ).alias("file_name"), F.encode(F.col("id").cast("string"), "UTF-8").alias("content"))).alias("attachments"))
    files = {(r["folder"], r["file_name"]): r for r in mail.extract_mail_reports(messages).collect()}
    assert files[("Your Scheduled Call Reports are ready", "attachment_1.png")]["message_id"] == 2997
    assert len(files) == 1 + 1 + 28
