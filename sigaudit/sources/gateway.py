"""Gateway requests: JSON bodies that carry a document's signatures.

A body holds ``verification_result`` (array of signatures), ``status``,
``fileName`` and ``timestamp`` (epoch ms).  Only bodies that parse as one JSON
object with a non-empty signature array are accepted; the rest are recorded
as rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigaudit.functions import variant as V
from sigaudit.functions.timecols import instant_epoch_ms


def _parsed(requests: DataFrame) -> DataFrame:
    parsed = requests.select("request_id", "received_at", "body",
                             V.parse_json_text(F.col("body")).alias("req"))
    return parsed.withColumn("req", V.only_objects(F.col("req")))


def parse_gateway_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests with the parsed body and the signature array."""
    r = F.col("req")
    sigs = V.field(r, "verification_result", "array<variant>")
    parsed = _parsed(requests).withColumn("sigs", sigs)
    accepted = parsed.filter(F.col("req").isNotNull() & F.coalesce(F.size("sigs") > 0, F.lit(False)))
    return accepted.select(
        "request_id", "received_at", "req", "sigs",
        V.field(r, "fileName", "string").alias("file_name"),
        V.field(r, "status", "string").alias("status"),
        F.coalesce(V.field(r, "timestamp", "bigint"), instant_epoch_ms("received_at")).alias("ts_ms"),
        F.size("sigs").cast("int").alias("n_signatures"),
        F.element_at("sigs", 1).alias("first_sig"),
        F.sha2(F.col("body").cast("binary"), 256).alias("body_hash"),
    )


def gateway_rejects(requests: DataFrame) -> DataFrame:
    """Requests that are not accepted, with the reason."""
    r = F.col("req")
    sigs = V.field(r, "verification_result", "array<variant>")
    reason = (F.when(r.isNull(), F.lit("body is not a single valid JSON object"))
              .when(sigs.isNull(), F.lit("verification_result missing or not an array"))
              .otherwise(F.lit("verification_result is empty")))
    parsed = _parsed(requests)
    return parsed.filter(r.isNull() | F.coalesce(F.size(sigs) <= 0, F.lit(True))).select(
        "request_id", reason.alias("reason"))


def read_gateway_requests(requests: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Accepted requests in their reporting columns.

    With ``rejects_path``, the rejected requests and their reasons are first
    written there, replacing what an earlier run of the same job wrote.
    """
    if rejects_path is not None:
        gateway_rejects(requests).write.mode("overwrite").parquet(rejects_path)
    return parse_gateway_requests(requests).select("request_id", "file_name", "status", "ts_ms", "n_signatures")
