"""Find secrets in texts by format and by entropy, in SQL expressions alone.

Three formats are searched by pattern: assignments to a name such as
``password``, access key ids, and long hexadecimal strings. Other long strings
of letters, digits or both are judged by their Shannon entropy: a window slides over
the string, the counts of the character that leaves and of the one that enters
are updated, and the string is reported if the entropy of some window reaches
the limit of its character class. Common harmless forms are on an allow-list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"

#: A necessary part of each format that is quick to look for.
ASSIGN_HINT = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
HEX_LONG = r"[0-9a-f]{24,}"
ACCESS_LONG = r"AKIA[A-Z0-9]{16,}"

#: Strings worth measuring: 20 characters or more, with a digit or letters of both cases.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})"
    r"(?=[A-Za-z+/_=-]*[0-9]|[a-z+/_=-]*[A-Z][A-Z+/_=-]*[a-z]|[A-Z+/_=-]*[a-z][a-z+/_=-]*[A-Z])[A-Za-z0-9+/_=-]+"
)
WINDOW = 20

#: A small letter alone between others, as random strings have but names do not,
#: save for the plural of an abbreviation and words of two letters.
LONE_LETTER = r"(?<=[^a-z])[a-rt-z](?<!Am|An|At|Be|By|Do|Go|He|Id|If|In|Is|It|Me|My|No|Of|Ok|On|Or|To|Up|We)(?![a-z])"

#: Forms that look random but are no secrets: UUIDs, dates and times, numbers
#: with separators, file and URL paths, words joined by hyphens or underscores,
#: long words and names in camel case. No group repeats without bound, as the
#: stack of the pattern matcher would overflow on very long strings.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9A-Za-z_-]*",
    r"[0-9+/_=-]+",
    # Parts of up to 16 characters between slashes.
    r"(?=.+/)(?!.*//)(?!.*[a-z0-9_-]{17})[a-z0-9_/-]+",
    # Words, some with a capital first or up to four digits last. Only the last one may lack small letters.
    r"(?=.*[-_])(?!.*[A-Za-z0-9][A-Z])(?!.*[0-9][A-Za-z])(?!.*[0-9]{5})(?!(.*[-_])?(?![A-Z]?[a-z])[A-Za-z0-9]*[-_])[A-Za-z0-9_-]+",
    rf"(?!.*{LONE_LETTER})[A-Za-z+/_=-]+",
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings that match ``pattern`` are reported from ``bits`` of entropy in a window."""

    pattern: str
    bits: float


#: The first class that fits counts. Twenty random characters reach about 3.4
#: bits from 16 different ones and 4.1 from 64.
CLASSES = (
    CharacterClass(r"[A-Za-z+/_=-]+", 3.6),
    CharacterClass(r"[0-9a-fA-F]+", 3.0),
    CharacterClass(r"[0-9a-z]+|[0-9A-Z]+", 3.5),
    CharacterClass(r"[A-Za-z0-9+/_=-]+", 3.7),
)

KINDS = ("assign", "access", "hex", "entropy")


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value built once; an expression inside a lambda is built anew for each element."""
    return F.transform(F.array(value), use)[0]


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters; 0 for shorter strings.

    Each step costs as much as the string has different characters, so the time
    grows with the length of the string and no faster.
    """
    # weight(c) = c log2 c of every count; entropy = log2(window) - sum(weight) / window
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])

    def lowest_sum(chars: Column, letters: Column, places: Column) -> Column:
        """The lowest sum of weights; ``places`` holds the index in ``letters`` of each character."""
        first = F.transform(letters, lambda x: F.size(F.filter(F.slice(chars, 1, window), lambda c: c == x)))

        def slide(state: Column, at: Column) -> Column:
            leaves, enters = F.get(places, at - window), F.get(places, at)
            out, into = F.get(state["counts"], leaves), F.get(state["counts"], enters)
            change = F.get(weight, out - 1) - F.get(weight, out) + F.get(weight, into + 1) - F.get(weight, into)
            new = F.when(leaves == enters, state["sum"]).otherwise(state["sum"] + change)
            counts = F.transform(state["counts"], lambda c, i: c - (i == leaves).cast("int") + (i == enters).cast("int"))
            return F.struct(counts.alias("counts"), new.alias("sum"), F.least(state["low"], new).alias("low"))

        def run(counts: Column) -> Column:
            total = F.aggregate(counts, F.lit(0.0), lambda s, c: s + F.get(weight, c))
            steps = F.when(F.size(chars) > window, F.sequence(F.lit(window), F.size(chars) - 1)).otherwise(F.array().cast("array<int>"))
            start = F.struct(counts.alias("counts"), total.alias("sum"), total.alias("low"))
            return F.aggregate(steps, start, slide, lambda state: state["low"])

        return _named(first, run)

    def measure(chars: Column) -> Column:
        def among(letters: Column) -> Column:
            places = F.transform(chars, lambda c: F.array_position(letters, c).cast("int") - 1)
            return _named(places, lambda p: lowest_sum(chars, letters, p))

        low = _named(F.array_distinct(chars), among)
        return F.when(F.size(chars) >= window, F.lit(math.log2(window)) - low / window).otherwise(0.0)

    return _named(F.split(text, ""), measure)


def _is_random(text: Column) -> Column:
    """Whether a candidate is not on the allow-list and reaches the limit of its class."""
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | text.rlike(f"^({form})$")
    limit = F.lit(None).cast("double")
    for kind in reversed(CLASSES):
        limit = F.when(text.rlike(f"^({kind.pattern})$"), kind.bits).otherwise(limit)
    return ~allowed & F.coalesce(window_entropy(text) >= limit, F.lit(False))


def _spans(text: Column, hint: Column, kind: str, pattern: str, keep) -> Column:
    """Places of the matches of ``pattern`` for which ``keep(match, group 2)`` holds.

    The text between matches and the matches themselves, measured in turn, give
    the places in code points.
    """
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), groups.alias("value"))
    span_type = "array<struct<start:int,kind:int,end:int>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        good = F.coalesce(keep(part["hit"], part["value"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).cast(span_type).alias("spans"))

    none = F.array().cast(span_type)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(hint, found).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All secrets in ``text`` as ``array<struct<start, kind, end>>``, in this order.

    ``kind`` is an index into ``KINDS``; places count code points, the end is
    exclusive. Matches of one kind do not overlap, those of different kinds may;
    an entropy span that lies inside a span found by format is left out. A null
    or empty text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    base = F.concat(
        _spans(text, text.rlike(ASSIGN_HINT), "assign", ASSIGN, lambda hit, value: F.length(value) >= 6),
        _spans(text, text.contains("AKIA"), "access", ACCESS_LONG, lambda hit, value: hit.isNotNull()),
        _spans(text, text.rlike(HEX_LONG), "hex", HEX_LONG, lambda hit, value: hit.isNotNull()),
    )
    random = _spans(text, text.rlike(CANDIDATE), "entropy", CANDIDATE, lambda hit, value: _is_random(hit))
    fresh = F.filter(random, lambda r: ~F.exists(base, lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"])))
    return F.array_sort(F.concat(base, fresh))


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with the column ``spans_col``; a column of that name is replaced."""
    return docs.withColumn(spans_col, secret_spans(F.col(text_col)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        between = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)
