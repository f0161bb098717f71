"""Column expressions shared by every signal.

Conventions kept from the data model: missing text is ``''`` (a missing map
key reads ``''``), durations are nanoseconds in ``Duration`` and are reported
in milliseconds, every bucket is a UTC floor, and counts of spans are weighted
by the sampling weight of each stored row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

ENTRY_KINDS = ("Server", "Consumer")
PARENT_KINDS = ("Client", "Producer")
STANDARD_KINDS = ("Internal", "Server", "Client", "Producer", "Consumer")
STANDARD_STATUS = ("Unset", "Ok", "Error")


def attr(map_col: str | Column, key: str) -> Column:
    """Map lookup where a missing key reads ''."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.coalesce(m.getItem(key), F.lit(""))


def first_non_empty(*cols: Column) -> Column:
    """First value that is neither null nor '' (else '')."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols], F.lit(""))


def deployment_env(map_col: str = "ResourceAttributes") -> Column:
    """Environment from resource attributes, new key first, kept as written."""
    return first_non_empty(attr(map_col, "deployment.environment.name"), attr(map_col, "deployment.environment"))


def http_method(map_col: str = "SpanAttributes") -> Column:
    return first_non_empty(attr(map_col, "http.request.method"), attr(map_col, "http.method"))


def http_status(map_col: str = "SpanAttributes") -> Column:
    return first_non_empty(attr(map_col, "http.response.status_code"), attr(map_col, "http.status_code"))


def db_statement(map_col: str = "SpanAttributes") -> Column:
    return first_non_empty(attr(map_col, "db.query.text"), attr(map_col, "db.statement"))


def is_entry_span() -> Column:
    """Entry span: server or consumer kind, or a true root."""
    return F.col("SpanKind").isin(*ENTRY_KINDS) | (F.col("ParentSpanId") == "")


def is_error() -> Column:
    return F.col("StatusCode") == "Error"


def duration_ms(col: str = "Duration") -> Column:
    return F.col(col) / F.lit(1_000_000.0)


def sample_rate() -> Column:
    """Sampling weight of a stored span: the number of real spans it stands for.

    1. ``SpanAttributes['SampleRate']`` when it parses as a finite number > 0;
    2. else the ``th:<hex>`` rejection threshold inside the ``ot=`` entry of
       ``TraceState`` (1 to 14 hex digits): ``1 / (1 - th / 16^len)``;
    3. else 1.
    """
    return F.coalesce(explicit_rate(), threshold_rate(), F.lit(1.0))


def explicit_rate() -> Column:
    """The weight in the ``SampleRate`` attribute, null if it is no finite number > 0."""
    explicit = F.expr("try_cast(SpanAttributes['SampleRate'] AS DOUBLE)")
    return F.when(~F.isnan(explicit) & (explicit > 0) & (explicit < F.lit(float("inf"))), explicit)


def threshold_rate() -> Column:
    """The weight in the ``th:`` entry of the trace state, null without one."""
    ot_entry = F.regexp_extract(F.col("TraceState"), r"(?:^|,)\s*ot=([^,]*)", 1)
    th = F.regexp_extract(ot_entry, r"(?:^|;)th:([0-9a-fA-F]{1,14})(?:;|$)", 1)
    # Whole numbers: with 14 digits the share kept can be too small for a double next to 1.
    every = F.expr("1L") * F.pow(F.lit(16), F.length(th)).cast("long")
    return F.when(th != "", every.cast("double") / (every - F.conv(th, 16, 10).cast("long")).cast("double"))


def display_name() -> Column:
    """HTTP server spans named by the method alone become 'METHOD ROUTE'."""
    method = http_method()
    route = attr("SpanAttributes", "http.route")
    return F.when(
        (F.col("SpanKind") == "Server") & (method != "") & (route != "") & (F.col("SpanName") == method),
        F.concat(method, F.lit(" "), route),
    ).otherwise(F.col("SpanName"))


def log_time() -> Column:
    """Log row time: ``Timestamp``, or ``ObservedTimestamp`` when it is the epoch."""
    return F.when(F.col("Timestamp") <= F.timestamp_micros(F.lit(0)), F.col("ObservedTimestamp")).otherwise(
        F.col("Timestamp")
    )


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """UTC floor of a timestamp to a multiple of ``seconds`` since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts: Column | str) -> Column:
    """The UTC day of a timestamp, whatever time zone the session has."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def last_wins(entries: Column) -> Column:
    """A string map from ``(key, value)`` entries in which a repeated key keeps its last value."""
    named = entries.cast("array<struct<key:string,value:string>>")

    def without_earlier(all_: Column) -> Column:
        rest = lambda i: F.slice(all_, i + 2, F.greatest(F.size(all_), F.lit(1)))
        return F.filter(all_, lambda e, i: ~F.exists(rest(i), lambda x: x["key"] == e["key"]))

    # Inside the one-element array the entries have a name, so they are built once, not once per entry.
    return F.map_from_entries(F.transform(F.array(named), without_earlier)[0])


def day_of(ts: Column | str) -> Column:
    return floor_seconds(ts, 86400)


def hour_of(ts: Column | str) -> Column:
    return floor_seconds(ts, 3600)


def minute_of(ts: Column | str) -> Column:
    return floor_seconds(ts, 60)


def severity_from_number(num: Column | str) -> Column:
    """Standard severity text for an OpenTelemetry severity number."""
    n = F.col(num) if isinstance(num, str) else num
    return (
        F.when(n.between(1, 4), "TRACE")
        .when(n.between(5, 8), "DEBUG")
        .when(n.between(9, 12), "INFO")
        .when(n.between(13, 16), "WARN")
        .when(n.between(17, 20), "ERROR")
        .when(n.between(21, 24), "FATAL")
        .otherwise("")
    )


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero (Spark ``round`` is HALF_UP on decimals)."""
    return F.round(col, digits)


def all_of(preds: list[Column | None]) -> Column:
    """Conjunction of the given predicates; missing ones are skipped."""
    present = [p for p in preds if p is not None]
    if not present:
        return F.lit(True)
    return reduce(lambda a, b: a & b, present)


def safe_div(num: Column, den: Column, zero: Column | None = None) -> Column:
    """``num / den``; ``zero`` (default null) when the denominator is 0 or null."""
    return F.when(den.isNull() | (den == 0), zero if zero is not None else F.lit(None)).otherwise(num / den)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an absolute http(s) URL by pattern, '' when it does not match.

    Host is lower-cased and stripped of port and user info; path has query and
    fragment removed, a trailing '/' removed except for the root, and an empty
    path reads '/'.
    """
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?([^?#]*)"
    ok = url.rlike(r"^[Hh][Tt][Tt][Pp][Ss]?://")
    host = F.lower(F.regexp_extract(url, pattern, 1))
    raw_path = F.regexp_extract(url, pattern, 2)
    path = F.when(raw_path == "", F.lit("/")).otherwise(raw_path)
    path = F.when((F.length(path) > 1) & path.endswith("/"), F.regexp_replace(path, r"/$", "")).otherwise(path)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    return F.when(ok, host).otherwise(F.lit("")), F.when(ok, path).otherwise(F.lit(""))


def utf8_length(col: Column) -> Column:
    return F.octet_length(col)
