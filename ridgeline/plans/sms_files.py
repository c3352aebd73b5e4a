"""XML broadcast files that the library writes: repaired requests to send again, and invented ones for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.generated import synthetic_requests
from ridgeline.operators.relational import verify_written
from ridgeline.plans import sms
from ridgeline.session import fresh_path, materialize
from ridgeline.sources.xml import read_broadcast_files, write_broadcast_files


def repaired_number(phone: Column) -> Column:
    """The ten digits of a mobile number written with spaces, a British country code or a leading 0; NULL if they aren't evident."""
    bare = F.regexp_replace(F.regexp_replace(phone, r"\p{IsWhite_Space}+", ""), r"\A(\+44|0044)?0?", "")
    return F.when(bare.rlike(r"\A7[0-9]{9}\z"), bare)


def send_again(rejected: DataFrame, folder: str) -> None:
    """Write the requests with a ``repaired_no`` as XML files, and check that staging accepts each of them once.

    ``rejected`` is a stored table of requests with all fields as text.
    """
    repaired = rejected.where("repaired_no is not null").select("broadcast_id", *[
        F.col("repaired_no").alias(c) if c == "target_mobile_no" else c for c in (*sms.REQUEST_COLUMNS, "sms_template_variables")])
    write_broadcast_files(repaired, folder)
    stored = materialize(sms.parsed_requests(read_broadcast_files(rejected.sparkSession, folder, "broadcast_id"), typed=False), "sent_again")
    verify_written(repaired, stored)
    refused = stored.where(sms.rejection_reason(F.col("target_mobile_no")).isNotNull()).count()
    if refused:
        raise RuntimeError(f"{refused} repaired requests would be rejected again")


def sms_number_repair(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Rejected requests with their repaired number; those that have one are written to ``folder`` as XML files."""
    phone = F.col("target_mobile_no")
    requests = sms.parsed_requests(sms.broadcasts(spark, base), typed=False).withColumn("reason", sms.rejection_reason(phone))
    rejected = materialize(requests.where("reason is not null").withColumn("repaired_no", repaired_number(phone)), "rejected_requests")
    send_again(rejected, folder or fresh_path(spark, "repaired_broadcasts"))
    return rejected.select(F.col("broadcast_id").alias("broadcastId"), F.col("sms_template_variables.brand_code").alias("brand"),
                           F.col("sms_template_variables.party_id").alias("partyId"),
                           F.col("sms_request_external_txn_ref").try_cast("long").alias("sms_request_external_txn_ref"),
                           phone.alias("phoneNumber"), "reason", "repaired_no")


def sms_test_broadcasts(spark: SparkSession, base: str, seed: int = 0, folder: str | None = None) -> DataFrame:
    """Write broadcasts as large as the received ones, with invented requests, as XML files; return the requests read back."""
    folder = folder or fresh_path(spark, "test_broadcasts")
    sizes = sms.parsed_requests(sms.broadcasts(spark, base)).groupBy("broadcast_id").agg(F.count(F.lit(1)).alias("requests"))
    invented = materialize(synthetic_requests(sizes, seed), "invented_requests")
    write_broadcast_files(invented, folder)
    stored = materialize(sms.parsed_requests(read_broadcast_files(spark, folder, "broadcast_id")), "test_requests")
    verify_written(invented, stored)
    return stored.select("broadcast_id", *sms.REQUEST_COLUMNS, "sms_template_variables")
