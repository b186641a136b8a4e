"""Secrets in texts, found in plain Spark expressions.

Three patterns find assignments to telling names, cloud access keys and long
hexadecimal strings.  Other long strings are judged by their randomness: a
window slides over the string, and the Shannon entropy of its characters is
kept up to date from their counts.  Where it reaches the limit of the string's
character class, the string is reported unless the allow-list knows it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import settled

# Kind, pattern, group whose length counts, shortest length.  Only matches that long are kept.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
WINDOW = 24
GROUP = 128  # matches that are handled together
NONE = ord("@")  # stands for a count of none
# Character class of a candidate, its pattern, and the bits a character from which it is random.
CLASSES = [("digits", r"^[0-9]+$", 3.3), ("hex", r"^[0-9A-Fa-f]+$", 3.2),
           ("one case", r"^([a-z0-9]+|[A-Z0-9]+)$", 3.8), ("any", r"", 4.0)]
# Long strings that are no secrets: words, paths of words that may end in a short number, identifiers in groups.
# The path's groups give nothing back (++), so a path of any length needs no deep recursion.
ALLOWED = [r"^[A-Za-z]+$", r"^[/_-]?(?:[A-Za-z]++[/_-]++)++(?:[A-Za-z]*|[A-Za-z]{0,15}[0-9]{1,4})$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"]
# Parts of a string that are examples or counting.  What stands before and after them is judged by itself.
PLACEHOLDER = r"(?<![A-Za-z0-9])[A-Za-z0-9]*?(?i:example|0123456789|abcdefgh)[A-Za-z0-9]*+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _groups(items: Column) -> Column:
    """``items`` in order, in lists of up to ``GROUP``."""
    return _once(items, lambda own: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(GROUP)), lambda k: F.slice(own, k, GROUP)))


def _gathered(items: Column, at: Column, add: Callable[[Column, Column], Column], kind: str) -> Column:
    """The list ``found`` that ``add`` builds from all ``items``, beginning at the place ``at``.

    Each append copies the list, so a list is built for each group of items and
    all are joined at the end.  Time then grows with the number of items, not its square.
    """
    def add_group(state: Column, group: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
        return F.aggregate(group, start, add, lambda own: F.struct(
            own["at"].alias("at"), F.array_append(state["found"], own["found"]).alias("found")))

    start = F.struct(at.alias("at"), F.array().cast(f"array<array<{kind}>>").alias("found"))
    return F.aggregate(_groups(items), start, add_group, lambda state: F.flatten(state["found"]))


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """``start, end, kind, value`` of the pattern's matches, in code points."""
    span_type = "struct<start:bigint,end:bigint,kind:int,value:string>"
    between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.zip_with(between, matches, lambda n, m: F.struct(n.alias("gap"), m.alias("match"))),
                       measured, lambda s, v: F.struct(s["gap"].alias("gap"), s["match"].alias("match"),
                                                       v.alias("value")))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least,
                                                F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    found = _gathered(parts, F.lit(0).cast("long"), add, span_type)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{span_type}>"))


def _pieces(span: Column, cuts: Column) -> Column:
    """``start, value`` of what ``cuts``, ordered by start, leave of a span, if as long as a window."""
    def add(state: Column, cut: Column) -> Column:
        return F.struct(F.greatest(state["at"], cut["end"]).alias("at"),
                        F.when(cut["start"] - state["at"] >= WINDOW, F.array_append(
                            state["found"], F.struct(state["at"].alias("start"), cut["start"].alias("end"))))
                        .otherwise(state["found"]).alias("found"))

    close = F.struct(span["end"].alias("start"), span["end"].alias("end"))
    left = _gathered(F.array_append(cuts, close), span["start"], add, "struct<start:bigint,end:bigint>")
    return F.transform(left, lambda p: F.struct(p["start"].alias("start"), F.substr(
        span["value"], (p["start"] - span["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int"))
        .alias("value")))


def _random_part(value: Column) -> Column:
    """``first, last``: ends of the first and last window of a string that reach its class's limit.

    Windows within the last part of a path or of a key with a prefix are held
    to the limit of that part's own class, unless it is a word.

    The state keeps the window, the count of each character in it and the sum
    of n log n over these counts, from which the entropy follows.  A step
    changes at most two counts.  Counts are held as a string with one character
    for each of the alphabet: ``@`` for none, ``A`` for one, and so on.
    """
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, char: Column) -> Column:
        full = F.length(state["window"]) == WINDOW
        gone = F.when(full, F.position(F.substring(state["window"], 1, 1), F.lit(ALPHABET))).otherwise(0)
        return _once(F.struct(full.alias("full"), gone.alias("gone"), F.position(char, F.lit(ALPHABET)).alias("come")),
                     lambda places: count(state, char, places))

    def count(state: Column, char: Column, places: Column) -> Column:
        old = F.when(places["gone"] > 0, F.ascii(F.substr(state["counts"], places["gone"], F.lit(1))) - NONE).otherwise(0)
        new = F.ascii(F.substr(state["counts"], places["come"], F.lit(1))) - NONE
        return _once(F.struct(old.alias("old"), new.alias("new")), lambda n: _once(
            F.when(places["gone"] == places["come"], state["total"]).otherwise(
                state["total"] - term(n["old"]) + term(n["old"] - 1) - term(n["new"]) + term(n["new"] + 1)),
            lambda total: moved(state, char, places, n, total)))

    def moved(state: Column, char: Column, places: Column, n: Column, total: Column) -> Column:
        fewer = F.when(places["gone"] > 0, F.overlay(
            state["counts"], F.char(n["old"] + (NONE - 1)), places["gone"], F.lit(1))).otherwise(state["counts"])
        end = state["end"] + 1
        within = (end - WINDOW >= state["tail"]["start"]) & (end <= state["tail"]["end"])
        limit = F.when(within, state["tail"]["limit"]).otherwise(state["limit"])
        random = (end >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= limit)
        return F.struct(
            state["limit"].alias("limit"), state["tail"].alias("tail"), end.alias("end"),
            F.concat(F.when(places["full"], F.substring(state["window"], 2, WINDOW))
                     .otherwise(state["window"]), char).alias("window"),
            F.when(places["gone"] == places["come"], state["counts"])
            .otherwise(F.overlay(fewer, F.char(n["new"] + (NONE + 1)), places["come"], F.lit(1))).alias("counts"),
            total.alias("total"),
            F.when(random, F.coalesce(state["first"], end)).otherwise(state["first"]).alias("first"),
            F.when(random, end).otherwise(state["last"]).alias("last"))

    def limit(string: Column) -> Column:
        return F.coalesce(*[F.when(string.rlike(pattern), F.lit(bits)) for _, pattern, bits in CLASSES])

    nothing = F.lit(None).cast("int")
    parts = F.rtrim(F.translate(value, "+/_-", "    "))
    last = F.substring_index(parts, " ", -1)
    tail = F.struct((F.length(parts) - F.length(last)).alias("start"), F.length(parts).alias("end"),
                    limit(F.when(last.rlike("[0-9]"), last).otherwise(value)).alias("limit"))
    start = F.struct(limit(value).alias("limit"), tail.alias("tail"), F.lit(0).alias("end"), F.lit("").alias("window"),
                     F.lit(chr(NONE) * len(ALPHABET)).alias("counts"),
                     F.lit(0.0).alias("total"), nothing.alias("first"), nothing.alias("last"))
    return F.aggregate(F.split(value, ""), start, slide,
                       lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    names = F.array(*[F.lit(n) for n in [k for k, *_ in PATTERNS] + ["entropy"]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (matches of the patterns) and ``random`` spans.

    Spans are ``start, end, kind, value`` in order, places in code points with
    the end exclusive.  Of a long string that touches base spans, only what they
    leave is judged for randomness.  Null texts count as empty and have no spans; every row is
    judged by itself.  The new columns replace those of the same name.
    """
    own = [c for c in docs.columns if c not in ("base", "random")]
    docs = docs.select(*own)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns(
        {f"_{kind}": _spans(text, k, pattern, group, least)
         for k, (kind, pattern, group, least) in enumerate(PATTERNS)}
        | {"_long": _spans(text, len(PATTERNS), CANDIDATE, 0, WINDOW)})
    found = found.select(*docs.columns, settled(F.array_sort(F.concat(*[f"_{k}" for k, *_ in PATTERNS])))
                         .alias("base"), "_long")
    found = found.withColumn("_near", settled(F.transform(F.filter(_groups(F.col("base")), lambda g: F.size(g) > 0),
        lambda g: F.struct(F.get(g, F.lit(0))["start"].alias("start"), F.array_max(g["end"]).alias("end"),
                           g.alias("spans")))))

    def cuts(span: Column) -> Column:
        def touches(other: Column) -> Column:
            return (other["start"] < span["end"]) & (other["end"] > span["start"])

        known = F.flatten(F.transform(F.filter("_near", touches), lambda g: F.filter(g["spans"], touches)))
        dull = _spans(span["value"], len(PATTERNS), PLACEHOLDER, 0, 0)
        return F.array_sort(F.concat(
            F.transform(known, lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"))),
            F.transform(dull, lambda d: F.struct((span["start"] + d["start"]).alias("start"),
                                                 (span["start"] + d["end"]).alias("end")))))

    pieces = F.flatten(F.transform("_long", lambda s: _pieces(s, cuts(s))))
    judged = F.filter(pieces, lambda p: ~reduce(lambda a, b: a | b, [p["value"].rlike(r) for r in ALLOWED]))
    parts = F.transform(judged, lambda p: F.struct(p.alias("piece"), _random_part(p["value"]).alias("part")))
    return found.select(*docs.columns, "base", settled(F.transform(
        F.filter(parts, lambda x: x["part"]["first"].isNotNull()), lambda x: F.struct(
            (x["piece"]["start"] + x["part"]["first"] - WINDOW).alias("start"),
            (x["piece"]["start"] + x["part"]["last"]).alias("end"), F.lit(len(PATTERNS)).alias("kind"),
            F.substr(x["piece"]["value"], x["part"]["first"] - WINDOW + 1,
                     x["part"]["last"] - x["part"]["first"] + WINDOW).alias("value")))).alias("random"))


def report_secrets(docs: DataFrame) -> DataFrame:
    """Counts of each kind, a digest of the pattern matches, and all spans as text."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(PATTERNS)],
        F.size("random").cast("long").alias("n_entropy"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("base", "random"))).alias("spans"))
