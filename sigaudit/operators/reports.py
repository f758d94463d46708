"""Warehouse reports: trust KPIs, status mix, issuers, loyalty and churn.

Every report is one aggregate over the fact table (plus small dimensions), so
Spark plans a partial aggregate per task and a final aggregate after a
shuffle of one row per group per task.  Results with a rank are ordered by a
total order (ties broken by name) so the numbers repeat run after run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.functions.ranking import with_global_rank, with_small_rank
from sigaudit.functions.timecols import ntz_literal
from sigaudit.operators.forensics import slice_by_date

PERSONAL_ORGANIZATION = "Uncategorized/Personal"  # label for facts without a company
LOYALIST = "Segment A (Loyalist)"
REGULAR = "Segment B (Regular)"
TRUSTED_LABEL = "TRUSTED DOCK"  # the dashboard's wording, kept as is
UNTRUSTED_LABEL = "UNTRUSTED / FRAUD ATTEMPT"
# Status types that count as valid or untrusted, in both loader vocabularies.
VALID_TYPES = ("valid_ideal", "trusted")
UNTRUSTED_TYPES = ("untrusted", "not trusted")


def trust_kpis(fact: DataFrame, start, end) -> DataFrame:
    """Totals, trusted and untrusted counts and shares, mean validity days."""
    rows = slice_by_date(fact, start, end)
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("is_trusted").cast("bigint").alias("trusted"),
        F.count_if(F.col("is_trusted") == 0).alias("untrusted"),
        F.avg("validity_days").alias("_avg_days"),
    )
    total = F.col("total")
    return agg.select(
        "total",
        F.coalesce(F.col("trusted"), F.lit(0)).cast("bigint").alias("trusted"),
        F.col("untrusted").cast("bigint").alias("untrusted"),
        F.coalesce(F.try_divide(F.col("trusted") * 100.0, total), F.lit(0.0)).alias("trusted_pct"),
        F.coalesce(F.try_divide(F.col("untrusted") * 100.0, total), F.lit(0.0)).alias("untrusted_pct"),
        F.coalesce(F.col("_avg_days").cast("bigint"), F.lit(0)).cast("bigint").alias("avg_validity_days"),
    )


def untrusted_alert(fact: DataFrame, start, end, threshold: int = 10) -> DataFrame:
    """Alert when the untrusted count (not the share) exceeds ``threshold``."""
    kpis = trust_kpis(fact, start, end)
    return kpis.select("untrusted", "untrusted_pct", (F.col("untrusted") > F.lit(threshold)).alias("alert"))


def data_coverage(fact: DataFrame) -> DataFrame:
    """First and last signing date and a ``Mon YYYY - Mon YYYY`` label."""
    day = F.to_date("signing_time")
    agg = fact.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    label = F.when(
        F.col("first_date").isNull(), F.lit("Data n/a")
    ).otherwise(F.concat(F.date_format("first_date", "MMM yyyy"), F.lit(" - "),
                         F.date_format("last_date", "MMM yyyy")))
    return agg.select("first_date", "last_date", label.alias("label"))


def status_breakdown(fact: DataFrame, integrity: DataFrame, start, end) -> DataFrame:
    """Count per stored status type, with totals in both vocabularies.

    The per-type counts are a handful of rows, so the totals are a window
    over that small result, never over the facts.
    """
    rows = slice_by_date(fact, start, end).select("integrity_key").join(
        integrity.select("integrity_key", "status_type"), "integrity_key", "inner")
    per_type = rows.groupBy("status_type").agg(F.count(F.lit(1)).alias("n"))
    norm = F.lower(F.trim(F.col("status_type")))
    # One row per status type: a window over that small result is cheap.
    everything = Window.partitionBy()
    all_total = F.sum("n").over(everything)
    valid_total = F.sum(F.when(norm.isin(*VALID_TYPES), F.col("n")).otherwise(0)).over(everything)
    untrusted_total = F.sum(F.when(norm.isin(*UNTRUSTED_TYPES), F.col("n")).otherwise(0)).over(everything)
    pct = F.coalesce(F.floor(F.try_divide(valid_total * 100.0, all_total)), F.lit(0))
    return per_type.select(
        "status_type", "n",
        F.coalesce(all_total, F.lit(0)).cast("bigint").alias("all_total"),
        F.coalesce(valid_total, F.lit(0)).cast("bigint").alias("valid_total"),
        F.coalesce(untrusted_total, F.lit(0)).cast("bigint").alias("untrusted_total"),
        pct.cast("bigint").alias("trusted_pct"),
    )


def _issuer_facts(fact: DataFrame, issuer: DataFrame, start, end) -> DataFrame:
    return slice_by_date(fact, start, end).select("issuer_key", "is_trusted").join(
        issuer.select("issuer_key", "common_name"), "issuer_key", "inner")


def issuer_bias(fact: DataFrame, issuer: DataFrame, start, end) -> DataFrame:
    """Trusted and untrusted counts per issuer name, highest untrusted share first."""
    per = _issuer_facts(fact, issuer, start, end).groupBy("common_name").agg(
        F.count_if(F.col("is_trusted") == 1).alias("trusted"),
        F.count_if(F.col("is_trusted") == 0).alias("untrusted"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("untrusted_share", F.col("untrusted") / F.col("total"))
    ranked = with_global_rank(per, [F.col("untrusted_share").desc(), F.col("common_name").asc_nulls_first()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def issuer_bias_long(bias: DataFrame) -> DataFrame:
    """Issuer bias as one row per issuer and status (zero counts kept)."""
    long = bias.select(
        F.col("common_name").alias("vendor"),
        F.col("trusted").alias("Trusted"),
        F.col("untrusted").alias("Untrusted"),
    ).unpivot("vendor", ["Trusted", "Untrusted"], "status", "count")
    return long.select("vendor", "status", F.col("count").cast("bigint"))


def loyalty_segments(fact: DataFrame, corporate: DataFrame, start, end,
                     min_activity: int = 3) -> DataFrame:
    """Activity per organization, loyalists (``>= min_activity``) first."""
    rows = slice_by_date(fact, start, end).select("corpo_key").join(
        corporate.select("corpo_key", "corpo_name"), "corpo_key", "left")
    org = F.coalesce(F.col("corpo_name"), F.lit(PERSONAL_ORGANIZATION)).alias("organization")
    per = rows.groupBy(org).agg(F.count(F.lit(1)).alias("activity"))
    per = per.withColumn("segment", F.when(F.col("activity") >= F.lit(min_activity), F.lit(LOYALIST))
                         .otherwise(F.lit(REGULAR)))
    ranked = with_global_rank(per, [F.col("activity").desc(), F.col("organization").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def churn_risk(fact: DataFrame, corporate: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Organizations last seen strictly before ``as_of - days`` (WIB both sides)."""
    if not 1 <= days <= 60:
        raise ValueError("days must be between 1 and 60")
    rows = fact.select("corpo_key", "signing_time").join(
        corporate.select("corpo_key", "corpo_name"), "corpo_key", "inner")
    last = rows.groupBy(F.col("corpo_name").alias("organization")).agg(
        F.max("signing_time").alias("last_seen"))
    cutoff = F.timestamp_add("DAY", F.lit(-days), ntz_literal(as_of))
    return last.filter(F.col("last_seen") < cutoff).withColumn("status", F.lit("AT RISK"))


def churn_alert(fact: DataFrame, corporate: DataFrame, as_of: str) -> DataFrame:
    """Number of organizations at churn risk at seven days."""
    return churn_risk(fact, corporate, as_of, 7).agg(F.count(F.lit(1)).alias("at_risk"))


def audit_summary(fact: DataFrame) -> DataFrame:
    """Count per trust flag (NULL and 0 apart) with a verdict label."""
    per = fact.groupBy("is_trusted").agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("label", F.when(F.col("is_trusted") == 1, F.lit(TRUSTED_LABEL))
                         .otherwise(F.lit(UNTRUSTED_LABEL)))
    return with_small_rank(per, [F.col("n").desc(), F.col("is_trusted").asc_nulls_last()])


def top_issuers(fact: DataFrame, issuer: DataFrame, start, end, k: int = 5) -> DataFrame:
    """The ``k`` issuer names with most verifications (ties by name)."""
    per = _issuer_facts(fact, issuer, start, end).groupBy("common_name").agg(
        F.count(F.lit(1)).alias("total"))
    order = [F.col("total").desc(), F.col("common_name").asc_nulls_first()]
    top = per.orderBy(*order).limit(k)
    return with_small_rank(top, order)


def issuer_preview(issuer: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest non-NULL issuer names, duplicates kept."""
    names = issuer.select("common_name").filter(F.col("common_name").isNotNull())
    order = [F.col("common_name").asc()]
    return with_small_rank(names.orderBy(*order).limit(n), order)


def _risk_summary(scored: DataFrame, key: str, extra) -> DataFrame:
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("final_risk").alias("mean_risk"),
        F.count_if(F.col("urgency") == "CRITICAL").alias("critical"),
        extra,
    )


def issuer_risk_summary(scored: DataFrame) -> DataFrame:
    """Per issuer: rows, mean final risk, critical and untrusted counts."""
    return _risk_summary(scored, "issuer", F.count_if(F.col("status") == "UNTRUSTED").alias("untrusted"))


def organization_risk_summary(scored: DataFrame) -> DataFrame:
    """Per organization: rows, mean final risk, critical count, last signing."""
    return _risk_summary(scored, "organization", F.max("signing_time").alias("last_signing"))


def daily_trust(fact: DataFrame) -> DataFrame:
    """Facts, trusted and expired ones, and the files or requests behind them, per source and day.

    The source is ``gateway`` for requests, else ``json`` or ``pdf`` by the file's extension.
    """
    origin = F.col("arrival.source_id")
    source = (F.when(F.col("grain") == "document", F.lit("gateway"))
              .when(F.lower(origin).endswith(".pdf"), F.lit("pdf")).otherwise(F.lit("json")))
    return fact.groupBy(source.alias("source"), "signing_date").agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(F.col("is_trusted") == 1).alias("trusted"),
        F.count_if(F.col("is_expired") == 1).alias("expired"), F.count_distinct(origin).alias("documents"))
