"""Crawl analytics: the provider crawl log, its cleaning, trends and audits.

The crawler records one log line per download attempt (timestamp, provider,
file name, URL, status).  These jobs read that log, clean it for the
warehouse, report daily harvests and distinct files, reconcile successful
downloads with the files actually held, and turn recorded download attempts
and stored provider pages into log lines and asset links.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigaudit.functions.ranking import with_global_rank
from sigaudit.functions.text import regex_trim
from sigaudit.functions.timecols import parse_wall_clock, wall_clock_text

LOG_COLUMNS = ("timestamp", "psre_name", "file_name", "source_url", "status")
# Text the crawler writes for "no value"; read as NULL like a missing cell.
MISSING_TOKENS = ("N/A", "None", "")
SUCCESS = "SUCCESS"  # only this status counts as a download (not SUCCESS_CACHED)
# Trimmed file names that mark a corrupt log entry (the first in any case).
CORRUPT_NAME_NAN = "nan"
CORRUPT_NAME_NONE = "None"

READ_LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("psre_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("status", T.StringType()),
])

CLEAN_LOG_SCHEMA = T.StructType(list(READ_LOG_SCHEMA.fields) + [
    T.StructField("fetch_date", T.DateType()),
    T.StructField("file_type", T.StringType()),
])


def _missing_to_null(c: Column) -> Column:
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def read_crawl_log(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """The crawl log as reports read it.

    ``N/A``, ``None`` and empty cells become NULL, the timestamp is parsed as
    ``yyyy-MM-dd HH:mm:ss`` wall-clock time (NULL when unreadable) and, with
    ``distinct``, exact duplicate lines appear once.  A log without all five
    columns gives an empty result.
    """
    if not set(LOG_COLUMNS) <= set(raw.columns):
        return raw.sparkSession.createDataFrame([], READ_LOG_SCHEMA)
    cells = {c: _missing_to_null(F.col(c).cast("string")) for c in LOG_COLUMNS}
    read = raw.select(
        parse_wall_clock(cells["timestamp"]).alias("timestamp"),
        *[cells[c].alias(c) for c in LOG_COLUMNS[1:]],
    )
    return read.dropDuplicates() if distinct else read


def clean_crawl_log(log: DataFrame, as_of: Column) -> DataFrame:
    """Warehouse form of every log line (duplicates kept).

    ``log`` is :func:`read_crawl_log` output with ``distinct=False``;
    ``as_of`` (WIB wall-clock) stands in for unreadable timestamps, whose
    ``fetch_date`` stays NULL.
    """
    name = F.coalesce(F.col("file_name"), F.lit("N/A"))
    after_dot = F.substring_index(name, ".", -1)
    file_type = F.when(name.contains(".") & (name != "N/A"), F.upper(after_dot)).otherwise(F.lit("UNKNOWN"))
    return log.select(
        F.coalesce(F.col("timestamp"), as_of).alias("timestamp"),
        F.upper(regex_trim(F.col("psre_name"))).alias("psre_name"),
        name.alias("file_name"),
        F.substring_index(F.col("source_url"), "?", 1).alias("source_url"),
        F.regexp_replace(F.col("status"), "FAILED_.*", "FAILED_SERVER").alias("status"),
        F.to_date(F.col("timestamp")).alias("fetch_date"),
        file_type.alias("file_type"),
    )


def _successes(log: DataFrame) -> DataFrame:
    return log.filter(F.col("status") == F.lit(SUCCESS))


def daily_harvest_trend(log: DataFrame) -> DataFrame:
    """Successful downloads per day and provider (as written, no case folding)."""
    rows = _successes(log).select(F.to_date("timestamp").alias("day"), "psre_name")
    rows = rows.filter(F.col("day").isNotNull() & F.col("psre_name").isNotNull())
    return rows.groupBy("day", "psre_name").agg(F.count(F.lit(1)).alias("n"))


def distinct_files_per_provider(log: DataFrame) -> DataFrame:
    """Exact number of distinct downloaded file names per provider.

    Spark plans the distinct count as a two-level aggregate (first on
    provider and name, then on provider), so no provider's names are gathered
    into one task.
    """
    rows = _successes(log).filter(F.col("psre_name").isNotNull())
    return rows.groupBy("psre_name").agg(F.count_distinct("file_name").alias("n_files"))


def approx_distinct_files_per_provider(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct file names per provider.

    With ``rsd`` 0.01 the standard error is 1%, so 5% is five standard errors;
    small counts are exact in the sparse representation, and an empty set
    gives 0.
    """
    rows = _successes(log).filter(F.col("psre_name").isNotNull())
    return rows.groupBy("psre_name").agg(F.approx_count_distinct("file_name", rsd).alias("n_files_approx"))


def recent_crawl_activity(log: DataFrame) -> DataFrame:
    """Every log line, newest first, numbered from 1."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("psre_name").asc_nulls_first(),
             F.col("status").asc_nulls_first(), F.col("file_name").asc_nulls_first(),
             F.col("source_url").asc_nulls_first()]
    ranked = with_global_rank(log.select(*LOG_COLUMNS), order)
    return ranked.select("timestamp", "psre_name", "status", "file_name", "rank")


def _held_names(manifest: DataFrame) -> DataFrame:
    return manifest.filter(~F.col("is_dir")).select(F.col("file_name").alias("_held")).distinct()


def reconcile_files(numbered_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Verdict per successful log line: validated, missing or corrupt entry.

    ``numbered_log`` is the log as stored with a ``line`` column (position
    from 1).  The manifest side is reduced to distinct held names before the
    join, so a name held in many places still matches once.
    """
    rows = numbered_log.filter((F.col("status") == F.lit(SUCCESS)) & F.col("file_name").isNotNull())
    rows = rows.withColumn("_name", regex_trim(F.col("file_name")))
    joined = rows.join(_held_names(manifest), F.col("_name") == F.col("_held"), "left")
    corrupt = ((F.col("_name") == "") | (F.lower(F.col("_name")) == CORRUPT_NAME_NAN)
               | (F.col("_name") == CORRUPT_NAME_NONE))
    verdict = (F.when(corrupt, F.lit("LOG_CORRUPTION"))
               .when(F.col("_held").isNotNull(), F.lit("VALIDATED"))
               .otherwise(F.lit("FILE_MISSING")))
    return joined.select(F.col("line").cast("bigint"), "psre_name", "file_name", verdict.alias("verdict"))


def reconciliation_verdict(reconciled: DataFrame) -> DataFrame:
    """One verdict: SECURED, NOTHING_TO_AUDIT or GHOSTING."""
    agg = reconciled.agg(F.count_if(F.col("verdict") == "VALIDATED").alias("validated"),
                         F.count(F.lit(1)).alias("total"))
    verdict = (F.when((F.col("validated") == F.col("total")) & (F.col("total") > 0), F.lit("SECURED"))
               .when(F.col("total") == 0, F.lit("NOTHING_TO_AUDIT"))
               .otherwise(F.lit("GHOSTING")))
    return agg.select(F.col("validated").cast("bigint"), F.col("total").cast("bigint"), verdict.alias("verdict"))


def asset_name(provider: Column, url: Column, as_of_epoch_seconds: int) -> Column:
    """Local file name for a downloaded asset.

    Provider without spaces, ``_``, then the URL's last path segment (cut at
    ``?``) keeping only letters, digits, ``.``, ``_`` and ``-``; an empty
    segment becomes ``extracted_asset_<epoch seconds>.pdf``.
    """
    segment = F.substring_index(F.substring_index(url, "/", -1), "?", 1)
    kept = F.regexp_replace(segment, r"[^\p{L}\p{N}._-]", "")
    fallback = F.lit(f"extracted_asset_{int(as_of_epoch_seconds)}.pdf")
    kept = F.when(kept == "", fallback).otherwise(kept)
    return F.concat(F.regexp_replace(provider, " ", ""), F.lit("_"), kept)


def name_assets(responses: DataFrame, as_of_epoch_seconds: int) -> DataFrame:
    return responses.select("seq", asset_name(F.col("psre_name"), F.col("url"), as_of_epoch_seconds)
                            .alias("file_name"))


def classify_fetches(responses: DataFrame, manifest: DataFrame, as_of_epoch_seconds: int) -> DataFrame:
    """Outcome of each recorded download attempt, in the crawler's order of checks.

    A name counts as held when the file listing has it or when an earlier
    attempt for the same name succeeded.  The first attempt that would
    succeed for a name not in the listing is its only ``SUCCESS``; later
    ones are cached.  That first attempt is a per-name minimum (a grouped
    aggregate with map-side combine), joined back on the name.
    """
    named = responses.withColumn("_name", asset_name(F.col("psre_name"), F.col("url"), as_of_epoch_seconds))
    html = F.lower(F.coalesce(F.col("content_type"), F.lit(""))).contains("text/html")
    would_succeed = (F.col("head_error").isNull() & ~html & F.col("get_error").isNull()
                     & (F.col("http_status") == 200))
    first_success = named.filter(would_succeed).groupBy("_name").agg(F.min("seq").alias("_first_seq"))
    held = _held_names(manifest)
    flagged = (named.join(first_success, "_name", "left")
               .join(held, F.col("_name") == F.col("_held"), "left"))
    in_listing = F.col("_held").isNotNull()
    earlier_success = F.col("_first_seq").isNotNull() & (F.col("_first_seq") < F.col("seq"))
    status = (F.when(F.col("head_error").isNotNull(), F.concat(F.lit("ERROR_"), F.col("head_error")))
              .when(html, F.lit("VALIDATION_FAILED_HTML"))
              .when(in_listing | earlier_success, F.lit("SUCCESS_CACHED"))
              .when(F.col("get_error").isNotNull(), F.concat(F.lit("ERROR_"), F.col("get_error")))
              .when(F.col("http_status") == 200, F.lit(SUCCESS))
              .otherwise(F.concat(F.lit("FAILED_HTTP_"), F.col("http_status").cast("string"))))
    out = flagged.withColumn("status", status)
    file_name = F.when(F.col("status").isin(SUCCESS, "SUCCESS_CACHED"), F.col("_name")).otherwise(F.lit("N/A"))
    return out.select("seq", "psre_name", "url", "status", file_name.alias("file_name"), "fetched_at")


def outcomes_as_log_lines(outcomes: DataFrame) -> DataFrame:
    """Classified fetches in the crawl log's five text columns."""
    return outcomes.select(
        wall_clock_text("fetched_at").alias("timestamp"),
        "psre_name", "file_name", F.col("url").alias("source_url"), "status")


def read_crawl_targets(pages: DataFrame) -> DataFrame:
    """One URL per provider from the stored page list, the last entry winning."""
    return pages.groupBy("psre_name").agg(F.max_by("base_url", "page_id").alias("url"))


def retention_plan(manifest: DataFrame, as_of: Column, seconds: int = 3600,
                   staging_dir: str = "/staging") -> DataFrame:
    """Top-level staging files modified strictly before ``as_of - seconds``.

    Dotfiles, keep-markers and folders are spared; nothing is deleted.
    """
    top_level = F.col("path").rlike("^(file:)?" + staging_dir.rstrip("/") + "/[^/]+$")
    cutoff = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    keep = (top_level & ~F.col("is_dir") & ~F.col("file_name").startswith(".")
            & ~F.col("file_name").contains("gitkeep") & (F.col("modified_at") < cutoff))
    return manifest.filter(keep).select("path", "modified_at")


# ---- links on stored provider pages -------------------------------------------------------------

ASSET_MARKERS = (".pdf", ".crt", ".cer", ".crl")  # link substrings the crawler harvests (case matters)
_ANCHOR_HREF = r"""(?is)<a\b[^>]*?[\s"'/]href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""


def _strip_inert_html(html: Column) -> Column:
    no_comments = F.regexp_replace(html, r"(?s)<!--.*?-->", " ")
    return F.regexp_replace(no_comments, r"(?is)<script\b.*?</script\s*>", " ")


def resolve_url(base: Column, href: Column) -> Column:
    """Absolute URL of ``href`` seen on the page at ``base``.

    Handles absolute, protocol-relative (``//host``), rooted (``/path``) and
    relative links, removing ``.`` and ``..`` segments of the path.
    """
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    base_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    base_dir = F.regexp_replace(base_path, r"[^/]*$", "")
    base_dir = F.when(base_dir == "", F.lit("/")).otherwise(base_dir)
    joined_path = F.when(href.startswith("/"), href).otherwise(F.concat(base_dir, href))
    path_part = F.regexp_extract(joined_path, r"^([^?#]*)", 1)
    rest = F.substring(joined_path, F.length(path_part) + 1, 1 << 30)
    segments = F.split(path_part, "/")
    normalized = F.aggregate(
        F.slice(segments, 2, 1 << 30), F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc).otherwise(F.concat(acc, F.array(s))))
    trailing = F.when(F.element_at(segments, -1).isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    clean_path = F.concat(F.lit("/"), F.array_join(normalized, "/"), trailing)
    clean_path = F.regexp_replace(clean_path, "//+$", "/")
    absolute = href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")
    return (F.when(absolute, href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .otherwise(F.concat(origin, clean_path, rest)))


def _anchor_hrefs(page: Column) -> Column:
    """The ``href`` of every anchor of a page, as written; NULL for a failed page."""
    anchors = F.regexp_extract_all(_strip_inert_html(page), F.lit(_ANCHOR_HREF), 0)
    return F.transform(anchors, lambda a: F.coalesce(
        F.nullif(F.regexp_extract(a, _ANCHOR_HREF, 1), F.lit("")),
        F.nullif(F.regexp_extract(a, _ANCHOR_HREF, 2), F.lit("")),
        F.regexp_extract(a, _ANCHOR_HREF, 3)))


def _asset_urls(hrefs: Column) -> Column:
    """Distinct absolute URLs of the links that name an asset."""
    wanted = F.filter(hrefs, lambda h: h.contains(ASSET_MARKERS[0]) | h.contains(ASSET_MARKERS[1])
                      | h.contains(ASSET_MARKERS[2]) | h.contains(ASSET_MARKERS[3]))
    return F.array_distinct(F.transform(wanted, lambda h: resolve_url(F.col("base_url"), F.trim(h))))


def harvest_asset_links(pages: DataFrame) -> DataFrame:
    """Distinct asset links per stored page, or a marker row.

    Comments and scripts are removed first; ``href`` values are unescaped
    (``&amp;``), kept when they contain one of :data:`ASSET_MARKERS`, and
    resolved against the page's base URL.  A page with no such link gives
    one ``NO_FILES`` row; a failed page (NULL html) gives ``CONNECTION_ERROR``.
    """
    hrefs = F.transform(_anchor_hrefs(F.col("html")), lambda h: F.regexp_replace(h, "&amp;", "&"))
    links = pages.select("page_id", "psre_name", "base_url", "html", _asset_urls(hrefs).alias("_links"))
    found = (links.filter(F.col("html").isNotNull() & (F.size("_links") > 0))
             .select("page_id", "psre_name", F.explode("_links").alias("url"), F.lit("FOUND").alias("status")))
    markers = links.filter(F.col("html").isNull() | (F.size("_links") == 0)).select(
        "page_id", "psre_name", F.col("base_url").alias("url"),
        F.when(F.col("html").isNull(), F.lit("CONNECTION_ERROR")).otherwise(F.lit("NO_FILES")).alias("status"))
    return found.unionByName(markers)


def provider_asset_links(harvested: DataFrame) -> DataFrame:
    """Distinct links per provider across all of its stored pages."""
    return harvested.filter(F.col("status") == "FOUND").select("psre_name", "url").distinct()


_ENTITY = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_entities(hrefs: pd.Series) -> pd.Series:
    """Links with every HTML entity (named or numeric, closed by ``;``) replaced by its character."""
    return hrefs.map(lambda links: None if links is None else [_ENTITY.sub(lambda m: html.unescape(m[0]), h) for h in links])


def _with_asset_links(pages: DataFrame, *columns: str) -> DataFrame:
    """One row per stored page row and distinct asset link (``url``) on it."""
    decoded = pages.select("base_url", *columns, _decode_entities(_anchor_hrefs(F.col("html"))).alias("_hrefs"))
    return decoded.select("base_url", *columns, F.explode(_asset_urls(F.col("_hrefs"))).alias("url"))


def provider_asset_gaps(pages: DataFrame, manifest: DataFrame, as_of_epoch_seconds: int) -> DataFrame:
    """Every asset that providers link to, and whether a copy is held.

    One row per provider and distinct link, with the local file name that a download gets, ``held``
    when the file listing has that name in any case, and the number of stored page rows that carry
    the link.  Failed pages and pages without asset links give no row.
    """
    links = _with_asset_links(pages, "psre_name").groupBy("psre_name", "url").agg(F.count(F.lit(1)).alias("pages"))
    named = links.withColumn("file_name", asset_name(F.col("psre_name"), F.col("url"), as_of_epoch_seconds))
    held = manifest.filter(~F.col("is_dir")).select(F.lower("file_name").alias("_held")).distinct()
    return named.join(held, F.lower("file_name") == F.col("_held"), "left").select(
        "psre_name", "url", "file_name", F.col("_held").isNotNull().alias("held"), "pages")


def published_periods(pages: DataFrame) -> DataFrame:
    """When each asset link stood on a provider's page: one row per unbroken run of captures.

    A page is a provider and base URL.  Its captures are the readable stored pages in order of
    ``captured_at``; those of one time count as one capture with the links of all.  ``published`` is
    the run's first capture and ``withdrawn`` the page's first capture without the link, NULL while
    the link still stands.  Failed pages count neither way, and neither do rows without a time.

    Each link opens at its capture and closes at the next one.  Where a run goes on, both fall on
    the same time and cancel out in a grouped sum, so that only the ends of runs are sorted by link.
    """
    page = ["psre_name", "base_url"]
    readable = pages.filter(F.col("html").isNotNull() & F.col("captured_at").isNotNull())
    captures = readable.select(*page, "captured_at").distinct().withColumn(
        "_next", F.lead("captured_at").over(Window.partitionBy(*page).orderBy("captured_at")))
    captures = captures.select(*[F.col(c).alias(f"_{c}") for c in (*page, "captured_at")], "_next")
    links = _with_asset_links(readable, "psre_name", "captured_at").distinct()
    same_capture = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*page, "captured_at")]
    ends = links.join(captures, same_capture).select(*page, "url", F.explode(F.array(
        F.struct(F.col("captured_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("_next").alias("at"), F.lit(-1).alias("step")))).alias("_end"))
    ends = (ends.filter(F.col("_end.at").isNotNull()).groupBy(*page, "url", F.col("_end.at").alias("published"))
            .agg(F.sum("_end.step").alias("_step")).filter(F.col("_step") != 0))
    following = Window.partitionBy(*page, "url").orderBy("published")
    return (ends.withColumn("withdrawn", F.lead("published").over(following)).filter(F.col("_step") > 0)
            .select(*page, "url", "published", "withdrawn"))


def provider_days(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attempts, downloads and held files per cleaned provider name and fetch date.

    ``log`` is :func:`read_crawl_log` output.  Downloads are counted by file name before the file
    listing is joined, so a name or provider with very many lines is one row there.
    """
    name = F.when(F.col("status") == SUCCESS, regex_trim(F.col("file_name")))
    counted = log.groupBy(F.upper(regex_trim(F.col("psre_name"))).alias("psre_name"),
                          F.to_date("timestamp").alias("fetch_date"), name.alias("_name")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == SUCCESS).alias("harvested"),
        F.count_if(F.col("status") == "SUCCESS_CACHED").alias("cached"))
    joined = counted.join(_held_names(manifest), F.col("_name") == F.col("_held"), "left")
    held = F.sum(F.when(F.col("_held").isNotNull(), F.col("harvested")).otherwise(0))
    return joined.groupBy("psre_name", "fetch_date").agg(
        *[F.sum(c).alias(c) for c in ("attempts", "harvested", "cached")], held.alias("held"))


def log_line_numbers(raw: DataFrame) -> DataFrame:
    """Add ``line`` (position from 1) to a log read from Parquet files.

    Uses each row's position inside its file (``_metadata.row_index``) plus
    the rows of all files before it in path order, so no sort of the log is
    needed.
    """
    meta = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select("_file", F.coalesce(
        F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    numbered = meta.join(offsets, "_file", "left")
    return numbered.withColumn("line", F.col("_offset") + F.col("_row") + 1).drop("_file", "_row", "_offset")
