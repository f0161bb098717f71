"""Browser sessions and web analytics.

Session metadata arrives as versioned rows (version 1 at start, version 2 at
end); the newest version per session wins. Session events are de-duplicated
on their scalar columns where a query counts each event once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import columns as C
from ..functions import text as X
from ..functions.facets import facet_counts
from ..functions.ranking import top_k_per_group, with_each_literal
from ..sources.tables import tables
from .metrics import map_identity

EVENT_IDENTITY = ["OrgId", "SessionId", "Timestamp", "Seq", "Type", "Url", "Level", "Message", "NetStatus", "TraceId"]
IDLE_GAP_MS = 15_000
# Session event types kept at ingest.
ALLOWED_EVENT_TYPES = ["navigation", "click", "input", "console", "network", "error", "custom"]


def newest_sessions(session_rows: DataFrame) -> DataFrame:
    """The highest-version row of every (OrgId, SessionId)."""
    cols = [c for c in session_rows.columns if c not in ("OrgId", "SessionId")]
    newest = session_rows.groupBy("OrgId", "SessionId").agg(F.max_by(F.struct(*cols), F.col("Version")).alias("r"))
    return newest.select("OrgId", "SessionId", "r.*")


def unique_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(EVENT_IDENTITY)


def session_list(spark: SparkSession, source) -> DataFrame:
    """One row per session from its newest version."""
    s = newest_sessions(tables(spark, source).session_rows)
    return s.select(
        "OrgId", "SessionId", "Version", "StartTime", "EndTime", "DurationMs", "Status", "VisitorId", "ServiceName",
        "EntryPath", "ExitPath", "PageViews", "ErrorCount", "Country", "BrowserName", "DeviceType",
        F.col("DurationMs").isNotNull().alias("Closed"),
    )


def session_activity(spark: SparkSession, source) -> DataFrame:
    """Active and idle time per session from gaps between consecutive events."""
    events = unique_events(tables(spark, source).session_events).select("OrgId", "SessionId", "Timestamp", "Seq")
    w = Window.partitionBy("OrgId", "SessionId").orderBy("Timestamp", "Seq")
    gaps = events.withColumn("gap_us", F.unix_micros("Timestamp") - F.lag(F.unix_micros("Timestamp")).over(w))
    agg = gaps.groupBy("OrgId", "SessionId").agg(
        F.count(F.lit(1)).alias("Events"),
        F.min("Timestamp").alias("FirstEvent"),
        F.max("Timestamp").alias("LastEvent"),
        F.sum(F.when(F.col("gap_us") <= IDLE_GAP_MS * 1000, F.col("gap_us")).otherwise(0)).alias("active_us"),
        F.sum(F.when(F.col("gap_us") > IDLE_GAP_MS * 1000, F.col("gap_us")).otherwise(0)).alias("idle_us"),
    )
    return agg.select(
        "OrgId", "SessionId", "Events", "FirstEvent", "LastEvent",
        (F.col("active_us") / 1000.0).alias("ActiveMs"),
        (F.col("idle_us") / 1000.0).alias("IdleMs"),
        ((F.unix_micros("LastEvent") - F.unix_micros("FirstEvent")) / 1000.0).alias("SpanMs"),
    )


def event_filter(type_=None, level=None, min_status=None, url_contains=None, message_contains=None):
    parts = []
    if type_ is not None:
        parts.append(F.col("Type") == type_)
    if level is not None:
        parts.append(F.col("Level") == level)
    if min_status is not None:
        parts.append(F.col("NetStatus") >= min_status)
    if url_contains is not None:
        parts.append(F.lower(F.col("Url")).contains(url_contains.lower()))
    if message_contains is not None:
        parts.append(F.lower(F.col("Message")).contains(message_contains.lower()))
    return C.all_of(parts)


def session_event_match(spark: SparkSession, source, type_="error", level=None, min_status=None, url_contains=None, message_contains=None) -> DataFrame:
    """Sessions with events matching a filter, joined to their session row."""
    t = tables(spark, source)
    pred = event_filter(type_, level, min_status, url_contains, message_contains)
    matches = t.session_events.filter(pred).groupBy("OrgId", "SessionId").agg(F.count(F.lit(1)).alias("Matches"))
    sessions = newest_sessions(t.session_rows.join(matches.select("OrgId", "SessionId"), ["OrgId", "SessionId"], "left_semi"))
    return matches.join(sessions.select("OrgId", "SessionId", "StartTime", "VisitorId"), ["OrgId", "SessionId"])


def session_went_wrong(spark: SparkSession, source) -> DataFrame:
    """Per session, the error, console-error and failed network events."""
    events = unique_events(tables(spark, source).session_events)
    is_error = F.col("Type") == "error"
    is_console = (F.col("Type") == "console") & (F.col("Level") == "error")
    is_network = (F.col("Type") == "network") & (F.col("NetStatus") >= 400)
    bad = events.filter(is_error | is_console | is_network)
    return bad.groupBy("OrgId", "SessionId").agg(
        F.count_if(is_error).alias("Errors"),
        F.count_if(is_console).alias("ConsoleErrors"),
        F.count_if(is_network).alias("NetworkFailures"),
        F.min("Timestamp").alias("FirstProblem"),
        F.min_by("Message", F.struct("Timestamp", "Seq")).alias("FirstMessage"),
    )


def sessions_for_trace(spark: SparkSession, source) -> DataFrame:
    """Each trace id listed by a session, with the trace's root service and size."""
    t = tables(spark, source)
    sessions = newest_sessions(t.session_rows).select("OrgId", "SessionId", F.explode("TraceIds").alias("TraceId"))
    links = sessions.filter(F.col("TraceId") != "").distinct()
    spans = t.spans.join(links.select("OrgId", "TraceId").distinct(), ["OrgId", "TraceId"], "left_semi")
    per_trace = spans.groupBy("OrgId", "TraceId").agg(
        F.min_by(F.when(F.col("ParentSpanId") == "", F.col("ServiceName")), F.when(F.col("ParentSpanId") == "", F.struct("Timestamp", "SpanId"))).alias("root"),
        F.count_distinct("SpanId").alias("SpanCount"),
    )
    out = links.join(per_trace, ["OrgId", "TraceId"], "left")
    return out.select(
        "OrgId", "TraceId", "SessionId", F.coalesce("root", F.lit("")).alias("RootService"), F.coalesce("SpanCount", F.lit(0)).cast("long").alias("SpanCount")
    )


def web_summary(spark: SparkSession, source) -> DataFrame:
    """Visitors, sessions, new visitors, bounces, identified users and mean duration per host."""
    s = newest_sessions(tables(spark, source).session_rows)
    agg = s.groupBy("OrgId", "Host").agg(
        F.count(F.lit(1)).alias("Sessions"),
        F.count_distinct("VisitorId").alias("Visitors"),
        F.count_distinct(F.when(F.col("VisitorIsNew") == 1, F.col("VisitorId"))).alias("NewVisitors"),
        F.count_if(F.col("PageViews") <= 1).alias("Bounced"),
        F.count_if(F.col("UserId") != "").alias("Identified"),
        F.avg("DurationMs").alias("MeanDurationMs"),
    )
    return agg.select(
        "OrgId", "Host", "Sessions", "Visitors", "NewVisitors", "Bounced",
        (F.col("Bounced") / F.col("Sessions")).alias("BounceRate"), "Identified", "MeanDurationMs",
    )


def page_views(events: DataFrame) -> DataFrame:
    """Navigation events and custom '$pageview' events, exact repeats once."""
    is_view = (F.col("Type") == "navigation") | ((F.col("Type") == "custom") & (F.col("Message") == "$pageview"))
    return unique_events(events).filter(is_view)


def web_timeseries(spark: SparkSession, source, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions, visitors and page views per time bucket."""
    t = tables(spark, source)
    s = newest_sessions(t.session_rows).groupBy("OrgId", C.floor_seconds("StartTime", bucket_seconds).alias("Bucket")).agg(
        F.count(F.lit(1)).alias("Sessions"), F.count_distinct("VisitorId").alias("Visitors")
    )
    v = page_views(t.session_events).groupBy("OrgId", C.floor_seconds("Timestamp", bucket_seconds).alias("Bucket")).agg(
        F.count(F.lit(1)).alias("PageViews")
    )
    out = s.join(v, ["OrgId", "Bucket"], "full_outer")
    return out.select(
        "OrgId", "Bucket",
        F.coalesce("Sessions", F.lit(0)).cast("long").alias("Sessions"),
        F.coalesce("Visitors", F.lit(0)).cast("long").alias("Visitors"),
        F.coalesce("PageViews", F.lit(0)).cast("long").alias("PageViews"),
    )


def page_rows(events: DataFrame) -> DataFrame:
    """Page views with normalised host (no port, no leading 'www.') and path."""
    host, path = C.url_parts(F.col("Url"))
    rows = page_views(events).select("OrgId", "SessionId", "Timestamp", "Seq", F.regexp_replace(host, r"^www\.", "").alias("Host"), path.alias("Path"))
    return rows.filter(F.col("Path") != "")


def web_pages(spark: SparkSession, source, limit: int = 50) -> DataFrame:
    """Most viewed pages per tenant with distinct sessions."""
    rows = page_rows(tables(spark, source).session_events)
    agg = rows.groupBy("OrgId", "Host", "Path").agg(F.count(F.lit(1)).alias("Views"), F.count_distinct("SessionId").alias("Sessions"))
    return top_k_per_group(agg, ["OrgId"], [F.col("Views").desc(), F.col("Host").asc(), F.col("Path").asc()], limit)


_WEB_DIMENSIONS = [
    ("browser", "BrowserName"),
    ("os", "OsName"),
    ("device", "DeviceType"),
    ("country", "Country"),
    ("language", "Language"),
    ("entry_path", "EntryPath"),
    ("exit_path", "ExitPath"),
    ("utm_source", "UtmSource"),
    ("utm_medium", "UtmMedium"),
    ("utm_campaign", "UtmCampaign"),
    ("host", "Host"),
]


def web_breakdowns(spark: SparkSession, source, limit: int = 10) -> DataFrame:
    """Sessions and visitors by twelve dimensions, top values per dimension."""
    s = newest_sessions(tables(spark, source).session_rows)
    dims = [F.struct(F.lit(name).alias("d"), F.col(col).alias("v")) for name, col in _WEB_DIMENSIONS]
    dims.append(F.struct(F.lit("referrer").alias("d"), X.referrer_host(F.col("Referrer"), F.col("Host")).alias("v")))
    rows = s.select("OrgId", "VisitorId", F.explode(F.array(*dims)).alias("x")).select(
        "OrgId", "VisitorId", F.col("x.d").alias("Dimension"), F.col("x.v").alias("Value")
    )
    agg = rows.filter(F.col("Value") != "").groupBy("OrgId", "Dimension", "Value").agg(
        F.count(F.lit(1)).alias("Sessions"), F.count_distinct("VisitorId").alias("Visitors")
    )
    return top_k_per_group(agg, ["OrgId", "Dimension"], [F.col("Sessions").desc(), F.col("Value").asc()], limit)


DEFAULT_FUNNEL = ["/", "/products/*", "/cart", "/checkout"]


def _step_regex(step: str) -> str:
    parts = [("[^/]+" if seg == "*" else _re_escape(seg)) for seg in step.split("/")]
    return "^" + "/".join(parts) + "$"


def _re_escape(text: str) -> str:
    import re

    return re.escape(text)


def web_funnel(spark: SparkSession, source, steps: list[str] | None = None) -> DataFrame:
    """Ordered funnel over page paths within a session (earliest matches)."""
    steps = steps or DEFAULT_FUNNEL
    views = page_rows(tables(spark, source).session_events).select("OrgId", "SessionId", F.struct("Timestamp", "Seq").alias("at"), "Path")
    reached = None
    counts = []
    for i, step in enumerate(steps, start=1):
        matching = views.filter(F.col("Path").rlike(_step_regex(step)))
        if reached is not None:
            matching = matching.join(reached.withColumnRenamed("at", "prev"), ["OrgId", "SessionId"]).filter(F.col("at") > F.col("prev"))
        reached = matching.groupBy("OrgId", "SessionId").agg(F.min("at").alias("at"))
        counts.append(reached.groupBy("OrgId").agg(F.count(F.lit(1)).alias("Sessions")).withColumn("Step", F.lit(i)).withColumn("StepPath", F.lit(step)))
    tenants = views.select("OrgId").distinct()
    spine = with_each_literal(tenants, [(i, s) for i, s in enumerate(steps, start=1)], ["Step", "StepPath"])
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    out = spine.join(all_counts, ["OrgId", "Step", "StepPath"], "left").withColumn("Sessions", F.coalesce("Sessions", F.lit(0)).cast("long"))
    first = out.filter(F.col("Step") == 1).select("OrgId", F.col("Sessions").alias("first"))
    return out.join(first, "OrgId").select(
        "OrgId", "Step", "StepPath", "Sessions", C.safe_div(F.col("Sessions").cast("double"), F.col("first").cast("double")).alias("ConversionFromFirst")
    )


def approx_distinct_visitors(spark: SparkSession, source, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors and users per host and day (HyperLogLog++)."""
    rows = tables(spark, source).session_rows
    return rows.groupBy("OrgId", "Host", C.utc_date("StartTime").alias("Day")).agg(
        F.approx_count_distinct("VisitorId", relative_sd).alias("Visitors"),
        F.approx_count_distinct(F.when(F.col("UserId") != "", F.col("UserId")), relative_sd).alias("Users"),
        F.count_distinct("SessionId").alias("Sessions"),
    )


def session_event_cleanup(spark: SparkSession, source) -> DataFrame:
    """Session events kept at ingest: allowed types only, long messages capped,
    page views tagged with host and path."""
    events = tables(spark, source).session_events
    kept = events.filter(F.col("Type").isin(*ALLOWED_EVENT_TYPES))
    is_view = (F.col("Type") == "navigation") | ((F.col("Type") == "custom") & (F.col("Message") == "$pageview"))
    host, path = C.url_parts(F.col("Url"))
    return kept.select(
        "OrgId", "SessionId", "Timestamp", "Seq", "Type", "Url",
        X.utf8_prefix(F.col("Message")).alias("Message"),
        F.when(is_view, 1).otherwise(0).alias("IsPageView"),
        F.when(is_view, host).otherwise("").alias("Host"),
        F.when(is_view, path).otherwise("").alias("Path"),
    )


# Byte caps on client-supplied session metadata: short dimension columns,
# free-text columns, and the user trait map (entries, key bytes, value bytes).
SESSION_META_MAX_DIMENSION_BYTES = 128
SESSION_META_MAX_TEXT_BYTES = 1024
SESSION_META_MAX_TRAITS = 24
SESSION_META_MAX_TRAIT_KEY_BYTES = 64
SESSION_META_MAX_TRAIT_VALUE_BYTES = 1024
SESSION_META_DIMENSION_COLUMNS = ["UtmSource", "UtmMedium", "UtmCampaign", "Host", "Language"]
SESSION_META_TEXT_COLUMNS = ["VisitorId", "UserEmail", "Referrer", "EntryPath", "ExitPath"]


def session_meta_cleanup(spark: SparkSession, source) -> DataFrame:
    """Session metadata rows as stored at ingest: dimension and text columns cut
    to their byte caps on a character boundary, user traits capped to the first
    24 entries with bounded keys and values. No row is dropped."""
    rows = tables(spark, source).session_rows
    cleaned = {c: X.utf8_prefix(F.col(c), SESSION_META_MAX_DIMENSION_BYTES) for c in SESSION_META_DIMENSION_COLUMNS}
    cleaned.update({c: X.utf8_prefix(F.col(c), SESSION_META_MAX_TEXT_BYTES) for c in SESSION_META_TEXT_COLUMNS})
    cleaned["UserTraits"] = X.capped_string_map(
        F.col("UserTraits"), SESSION_META_MAX_TRAITS, SESSION_META_MAX_TRAIT_KEY_BYTES, SESSION_META_MAX_TRAIT_VALUE_BYTES
    )
    return rows.withColumns(cleaned)


def dropped_event_types(spark: SparkSession, source) -> DataFrame:
    """Rows dropped by the ingest clean-up, counted per type."""
    events = tables(spark, source).session_events
    return events.filter(~F.col("Type").isin(*ALLOWED_EVENT_TYPES)).groupBy("Type").agg(F.count(F.lit(1)).alias("Dropped"))


def length_bound(duration_ms: Column) -> Column:
    """Lower bound of a session length's bucket; bounds grow from one second by the root of two."""
    # The small addend keeps a length that lies on a bound from falling below it by rounding.
    steps = F.greatest(F.floor(2 * F.log2(duration_ms / 1000) + 1e-9), F.lit(0))
    return F.round(1000 * F.pow(F.lit(2.0), steps / 2)).cast("long")


def session_facets(spark: SparkSession, source) -> DataFrame:
    """Sessions per service, browser, country, device and length, those with errors, and typical lengths."""
    sessions = newest_sessions(tables(spark, source).session_rows)
    lasted = F.col("DurationMs") > 0
    counts = facet_counts(sessions, {
        "service": F.col("ServiceName"),
        "browser": F.col("BrowserName"),
        "country": F.col("Country"),
        "device": F.col("DeviceType"),
        "errors": F.when(F.col("ErrorCount") > 0, "true"),
        "duration_bucket": F.when(lasted, length_bound(F.col("DurationMs")).cast("string")),
    })
    typical = sessions.filter(lasted).groupBy("OrgId").agg(F.percentile("DurationMs", [0.5, 0.95]).alias("p"))
    named = F.array(*[F.struct(F.lit(name), F.floor(F.col("p")[i] + 0.5)) for i, name in enumerate(("p50", "p95"))])
    stats = typical.select("OrgId", F.lit("duration_stat").alias("FacetType"), F.inline(named).alias("Value", "Count"))
    return counts.unionByName(stats)


def session_transcript(spark: SparkSession, source, session: str | None = None, problems_only: bool = False) -> DataFrame:
    """Events of one session, or of all, in order, with problems marked."""
    events = tables(spark, source).session_events
    if session is not None:
        events = events.filter(F.col("SessionId") == session)
    events = events.withColumn("attributes_key", map_identity("Attributes")).dropDuplicates([*EVENT_IDENTITY, "attributes_key"])
    in_order = Window.partitionBy("OrgId", "SessionId").orderBy("Timestamp", "Seq", "Type", "Url", "Message")
    wrong = (F.col("Type") == "error") | ((F.col("Type") == "console") & (F.col("Level") == "error")) | ((F.col("Type") == "network") & (F.col("NetStatus") >= 400))
    told = events.select(
        "OrgId", "SessionId", F.row_number().over(in_order).alias("Position"), "Timestamp",
        ((F.unix_micros("Timestamp") - F.unix_micros(F.min("Timestamp").over(in_order))) / 1000).alias("OffsetMs"),
        "Seq", "Type", "Url", "Level", "Message", "NetStatus", "TraceId", "Attributes", F.coalesce(wrong, F.lit(False)).alias("WentWrong"),
    )
    return told.filter("WentWrong") if problems_only else told


PAGE_FILTERS = ("Host", "Path")
SESSION_FILTERS = ("Country", "DeviceType", "BrowserName", "UtmSource", "VisitorIsNew")
DESKTOP_CHECKOUT = {"Path": "/checkout", "DeviceType": "desktop"}


def web_segment_report(spark: SparkSession, source, filters: dict | None = None) -> DataFrame:
    """Daily sessions, visitors and page views of one audience.

    ``filters`` maps names in :data:`PAGE_FILTERS` and :data:`SESSION_FILTERS` to
    values; the default is desktop sessions that saw the checkout. Filters on
    pages hold for sessions too, which need one page view that meets them all,
    and filters on sessions hold for their page views.
    """
    filters = DESKTOP_CHECKOUT if filters is None else filters
    data, session = tables(spark, source), ["OrgId", "SessionId"]

    def meets(names: tuple[str, ...]) -> Column | None:
        parts = [F.col(name) == filters[name] for name in names if name in filters]
        return C.all_of(parts) if parts else None

    of_page, of_session = meets(PAGE_FILTERS), meets(SESSION_FILTERS)
    events = data.session_events.where("Type = 'navigation'").withColumn("__attributes", map_identity("Attributes"))
    host, path = C.url_parts(F.col("Url"))
    views = events.dropDuplicates([*EVENT_IDENTITY, "__attributes"]).select(*session, "Timestamp", F.regexp_replace(host, r"^www\.", "").alias("Host"), path.alias("Path"))
    sessions = newest_sessions(data.session_rows)
    if of_page is not None:
        views = views.where(of_page & (F.col("Path") != ""))
    if of_session is not None:
        sessions = sessions.where(of_session)
    counted_views = views.join(sessions.select(*session), session, "left_semi") if of_session is not None else views
    counted = sessions.join(views.select(*session), session, "left_semi") if of_page is not None else sessions
    known = F.col("VisitorId") != ""
    per_day = counted.groupBy("OrgId", C.utc_date("StartTime").alias("Day")).agg(
        F.count(F.lit(1)).alias("Sessions"), F.count_distinct(F.when(known, F.col("VisitorId"))).alias("Visitors"),
        F.count_if(F.col("VisitorIsNew") == 1).alias("NewSessions"), F.count_if(known).alias("Identified"),
        F.count_if(known & (F.col("PageViews") <= 1)).alias("Bounced"),
    )
    viewed = counted_views.groupBy("OrgId", C.utc_date("Timestamp").alias("Day")).agg(F.count(F.lit(1)).alias("PageViews"))
    return per_day.join(viewed, ["OrgId", "Day"], "full_outer").na.fill(0)
