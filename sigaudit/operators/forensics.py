"""The scored audit log: which verifications in a period are risky, and why.

Steps, in the order the dashboard applies them:

1. :func:`slice_by_date` keeps facts whose signing date is in the range.
2. :func:`verification_detail` joins issuer, organization and integrity
   evidence (inner joins: facts missing any dimension drop out).
3. :func:`score_detail` adds the three document scores and the anomaly label.
   The weighted-product score is scaled by its maximum over the whole range,
   so it is computed before any drill-down filter.
4. :func:`expiring_soon` and :func:`drill_down` narrow the scored rows;
   filters never change scores.
5. :func:`forensic_log` ranks the rows newest load first, and
   :func:`paginate` cuts one page of it; :func:`forensic_page` finds one page
   without ranking the others.

Join plan: the issuer dimension is fixed-size and the company dimension is a
few rows per tenant, so Spark's size estimate (or adaptive execution at run
time) turns those joins into broadcast hash joins.  The integrity dimension
has one row per fact, so that join shuffles on ``integrity_key``; a runtime
bloom filter built from the date-filtered facts prunes the integrity scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigaudit.functions.ranking import with_global_rank
from sigaudit.session import checkpoint_root

RISKY_WORDS = ("Untrusted", "Self-Signed")  # reason words that mean danger
TECHNICAL_WORD = "Technical"  # reason word for technical LTV problems
WARNING_WORDS = ("Technical", "LTV Not")  # reason words for the warning label

URGENCY_CRITICAL = 0.7
URGENCY_MODERATE = 0.4


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def slice_by_date(fact: DataFrame, start, end) -> DataFrame:
    """Facts whose date of ``signing_time`` lies in ``[start, end]``.

    The predicate is written on the timestamp itself; Catalyst rewrites the
    date cast into a timestamp range that reaches the Parquet reader.
    """
    day = F.to_date("signing_time")
    return fact.filter(day.between(_as_date(start), _as_date(end)))


def verification_detail(fact: DataFrame, integrity: DataFrame, issuer: DataFrame,
                        corporate: DataFrame, start, end) -> DataFrame:
    """One row per in-range fact with its issuer, organization and reason."""
    facts = slice_by_date(fact, start, end).select(
        "verification_id", "doc_id", "is_trusted", "issuer_key", "corpo_key", "integrity_key",
        "ltv_status", "signing_time", "is_expired", "validity_days", "arrival")
    issuers = issuer.select("issuer_key", F.col("common_name").alias("issuer"))
    companies = corporate.select("corpo_key", F.col("corpo_name").alias("organization"))
    evidence = integrity.select("integrity_key", "reason")
    joined = (facts.join(issuers, "issuer_key", "inner")
              .join(companies, "corpo_key", "inner")
              .join(evidence, "integrity_key", "inner"))
    return joined.select(
        "verification_id", "doc_id", "is_trusted", "issuer", "ltv_status", "organization",
        "reason", "signing_time", "is_expired",
        F.coalesce(F.col("validity_days"), F.lit(0)).alias("validity_days"), "arrival")


def _criteria(df: DataFrame) -> tuple[Column, Column, Column]:
    u = F.when(F.col("is_trusted") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    e = F.when(F.col("is_expired") == 1, F.lit(1.0)).otherwise(F.lit(0.0))
    v = (F.lit(365.0) - F.least(F.col("validity_days"), F.lit(365))) / F.lit(365.0)
    return u, e, v


def document_risk_saw(detail: DataFrame) -> DataFrame:
    """Adds ``risk_saw = 0.5u + 0.3e + 0.2v`` (unrounded)."""
    u, e, v = _criteria(detail)
    return detail.withColumn("risk_saw", F.lit(0.5) * u + F.lit(0.3) * e + F.lit(0.2) * v)


def document_risk_wp(detail: DataFrame) -> DataFrame:
    """Adds ``raw_wp`` and ``risk_wp = raw_wp / max(raw_wp)`` over all rows.

    The maximum is a scalar subquery: Spark computes it once with a partial
    and a final aggregate and uses it as a constant, so no row moves to a
    single task and nothing is cross-joined.
    """
    u, e, v = _criteria(detail)
    floor = F.lit(0.001)
    raw = (F.pow(F.greatest(u, floor), F.lit(0.5)) * F.pow(F.greatest(e, floor), F.lit(0.3))
           * F.pow(F.greatest(v, floor), F.lit(0.2)))
    with_raw = detail.withColumn("raw_wp", raw)
    top = with_raw.select(F.max("raw_wp")).scalar()
    return with_raw.withColumn("risk_wp", F.col("raw_wp") / top)


def reason_weight(reason: Column) -> Column:
    risky = reason.contains(RISKY_WORDS[0]) | reason.contains(RISKY_WORDS[1])
    return (F.when(risky, F.lit(1.0))
            .when(reason.contains(TECHNICAL_WORD), F.lit(0.6))
            .otherwise(F.lit(0.0)))


def urgency_label(score: Column) -> Column:
    return (F.when(score >= URGENCY_CRITICAL, F.lit("CRITICAL"))
            .when(score >= URGENCY_MODERATE, F.lit("MODERATE"))
            .otherwise(F.lit("LOW/SAFE")))


def document_risk_hybrid(scored: DataFrame) -> DataFrame:
    """Adds ``final_risk = 0.4h + 0.6 (saw + wp) / 2`` and its urgency label."""
    h = reason_weight(F.col("reason"))
    final = F.lit(0.4) * h + F.lit(0.6) * (F.col("risk_saw") + F.col("risk_wp")) / F.lit(2.0)
    return scored.withColumn("final_risk", final).withColumn("urgency", urgency_label(F.col("final_risk")))


def anomaly_labels(detail: DataFrame) -> DataFrame:
    reason = F.col("reason")
    danger = reason.contains(RISKY_WORDS[0]) | reason.contains(RISKY_WORDS[1])
    warning = reason.contains(WARNING_WORDS[0]) | reason.contains(WARNING_WORDS[1])
    label = (F.when(danger, F.lit("DANGER")).when(warning, F.lit("WARNING"))
             .otherwise(F.lit("SAFE")))
    return detail.withColumn("anomaly", label)


def score_detail(detail: DataFrame) -> DataFrame:
    """All scores and labels for the detail rows, before any filter."""
    scored = document_risk_hybrid(document_risk_wp(document_risk_saw(detail)))
    scored = anomaly_labels(scored)
    return scored.withColumn(
        "status", F.when(F.col("is_trusted") == 1, F.lit("TRUSTED")).otherwise(F.lit("UNTRUSTED")))


def filter_issuer(scored: DataFrame, issuer: str | None) -> DataFrame:
    if issuer is None:
        return scored
    return scored.filter(F.trim(F.col("issuer")) == F.lit(issuer.strip()))


def expiring_soon(scored: DataFrame, days: int = 999) -> DataFrame:
    """Rows with fewer than ``days`` left, or every row when none qualifies.

    ``exists`` is a scalar subquery evaluated once; the rows themselves are
    filtered in place.
    """
    near = F.col("validity_days") < F.lit(days)
    any_near = scored.filter(near).select(F.lit(1)).limit(1).exists()
    return scored.filter(near | ~any_near)


def drill_down(scored: DataFrame, issuer: str | None = None, status: str | None = None,
               search: str | None = None) -> DataFrame:
    """Issuer equality, status equality ignoring case, regex search."""
    out = filter_issuer(scored, issuer)
    if status is not None:
        out = out.filter(F.upper(F.trim(F.col("status"))) == F.lit(status.strip().upper()))
    if search is not None:
        pattern = "(?iu)" + search
        out = out.filter(F.col("doc_id").rlike(pattern) | F.col("issuer").rlike(pattern))
    return out


FORENSIC_COLUMNS = [
    "verification_id", "doc_id", "urgency", "status", "final_risk", "validity_days",
    "signing_time", "issuer", "organization", "ltv_status", "anomaly", "reason",
    "risk_saw", "risk_wp",
]

def newest_load_first() -> list[Column]:
    """Load order, newest first, with the verification ID breaking ties."""
    return [F.col("arrival.source_time").desc(), F.col("arrival.source_id").desc(),
            F.col("arrival.pos").desc(), F.col("verification_id").desc()]


def filtered_log(detail: DataFrame, issuer: str | None = None, expiring: bool = False,
                 status: str | None = None, search: str | None = None,
                 expiring_days: int = 999) -> DataFrame:
    """Scored rows after the drill-down filters, in the dashboard's order."""
    scored = score_detail(detail)
    scored = filter_issuer(scored, issuer)
    if expiring:
        scored = expiring_soon(scored, expiring_days)
    return drill_down(scored, None, status, search)


def forensic_log(detail: DataFrame, issuer: str | None = None, expiring: bool = False,
                 status: str | None = None, search: str | None = None) -> DataFrame:
    """The scored audit log, ranked newest load first (``rank`` from 1).

    The joined detail is materialized once: without filters the ranking's
    checkpoint holds it and the weighted-product maximum scans that
    checkpoint; with filters the detail is checkpointed before scoring, so
    the maximum still covers every row of the range and the joins run once.
    """
    if issuer is None and not expiring and status is None and search is None:
        ranked = with_global_rank(detail, newest_load_first())
        return score_detail(ranked).select(*FORENSIC_COLUMNS, "rank")
    base = detail.checkpoint(eager=True)
    rows = filtered_log(base, issuer, expiring, status, search)
    ranked = with_global_rank(rows.select(*FORENSIC_COLUMNS, "arrival"), newest_load_first())
    return ranked.select(*FORENSIC_COLUMNS, "rank")


PAGE_SIZES = (10, 25, 50, 100)


def _check_page_size(size: int) -> None:
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")


def paginate(ranked: DataFrame, page: int, size: int = 10, rank_col: str = "rank") -> DataFrame:
    """One page of a ranked result, clamped to the last page.

    The row count is a scalar subquery; the page bounds are column
    arithmetic on it, so the driver never sees the data.
    """
    _check_page_size(size)
    n = ranked.select(F.count(F.lit(1))).scalar()
    pages = F.greatest(F.ceil(n / F.lit(size)), F.lit(1))
    p = F.least(F.greatest(F.lit(page), F.lit(1)), pages)
    lo = (p - 1) * F.lit(size)
    hi = p * F.lit(size)
    rank = F.col(rank_col)
    return (ranked.filter((rank > lo) & (rank <= hi))
            .withColumn("page_number", p.cast("int"))
            .withColumn("page_count", pages.cast("int")))


def forensic_page(detail: DataFrame, page: int, size: int = 10) -> DataFrame:
    """One page of the unfiltered log, clamped to the last page, sorting only the loads around it.

    Rows are counted by the hour of their load.  The running count, newest hour
    first, tells which hours hold the page; only their rows are sorted.  The
    joined detail is stored first, so that counting and fetching join it once.
    """
    _check_page_size(size)
    checkpoint_root(detail.sparkSession)
    rows = detail.withColumn("_hour", F.date_trunc("hour", "arrival.source_time")).checkpoint(eager=True)
    total = rows.count()
    pages = max(-(-total // size), 1)
    page = min(max(page, 1), pages)
    first, last = (page - 1) * size, page * size
    # One row per hour of the loading history: a window over it is cheap.
    earlier = Window.orderBy(F.col("_hour").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    held = hours.filter((F.col("_before") < last) & (F.col("_before") + F.col("_n") > first)).select(
        F.col("_hour").alias("_held"), F.min("_before").over(Window.partitionBy()).alias("_skipped"))
    near = score_detail(rows).join(F.broadcast(held), F.col("_hour").eqNullSafe(F.col("_held")))
    ranked = with_global_rank(near.select(*FORENSIC_COLUMNS, "arrival", "_skipped"), newest_load_first())
    return (ranked.withColumn("rank", F.col("rank") + F.col("_skipped"))
            .filter((F.col("rank") > first) & (F.col("rank") <= last))
            .select(*FORENSIC_COLUMNS, "rank", F.lit(page).alias("page_number"), F.lit(pages).alias("page_count")))
