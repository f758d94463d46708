"""Repairing a warehouse into which the same files were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Facts that agree in all of these are loads of one signature or document (NULL equals NULL).
SAME_FACT = ("grain", "doc_id", "signer_key", "issuer_key", "signing_time", "arrival.source_id", "arrival.pos")


def first_loads(fact: DataFrame) -> DataFrame:
    """The earliest load of each fact with all its columns, and ``copies``, the number of its loads.

    Loads of the same time are told apart by ``verification_id``; a load without a time comes last.
    The earliest row is a grouped minimum, so copies are reduced before they are shuffled.
    """
    order = F.struct(F.col("ingested_at").isNull(), "ingested_at", "verification_id", "integrity_key")
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(SAME_FACT)]
    return (fact.groupBy(*keys).agg(F.min_by(F.struct(*fact.columns), order).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("_first.*", "copies"))


def evidence_still_used(integrity: DataFrame, fact: DataFrame, kept: DataFrame) -> DataFrame:
    """Integrity rows without those that only dropped facts used."""
    dropped = fact.select("integrity_key").join(kept.select("integrity_key"), "integrity_key", "left_anti")
    return integrity.join(dropped, "integrity_key", "left_anti")
