"""Secret scanning: known credential forms and strings of high entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, regex group whose length is checked, least length of that group
ASSIGNED = ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8)
ACCESS_KEY = ("access", "AKIA[A-Z0-9]+", 0, 16)
HEX_RUN = ("hex", "[0-9a-f]{32,}", 0, 32)

WINDOW = 20
UNIT = 1 << 32
SCAN_BLOCK = 64
# Code points of a text that are cut out at a time.
CUT = 1024
# Character classes of candidate strings, the narrowest first: name, pattern
# of the whole string, least entropy in bits per character of some window.
CLASSES = [("hex", "^[0-9A-Fa-f]+$", 3.0), ("alphanumeric", "^[0-9A-Za-z]+$", 3.6), ("base64", "^.*$", 3.9)]
CANDIDATE = "[A-Za-z0-9+/_-]{%d,}" % WINDOW
# A part of a path that is a plain name or number, such as hooks, Example2 or 2024.
PATH_NAME = "(?:[A-Z]?[a-z_-]+[0-9]*|[A-Z_-]+[0-9]*|[0-9_-]+)(?![A-Za-z0-9+_-])"
# What is judged of a candidate, the widest first: all of it, as keys in base64 may hold
# slashes; what lies between the names of a path; each part of the path; runs without a dash.
PARTS = [CANDIDATE, f"(?<![A-Za-z0-9+_-])(?:(?!{PATH_NAME})[A-Za-z0-9+_-]+/?)++", "[A-Za-z0-9+_-]{%d,}" % WINDOW,
         "[A-Za-z0-9+]{%d,}" % WINDOW]
# Strings that look random but are no secrets: UUIDs, file paths, ordered alphabets.
ALLOWED = ["^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", "^/?([a-z_-]+/)++[a-z_-]*$",
           "(?i)abcdefghij|0123456789|example"]


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once, however often and in whatever lambda the body uses it."""
    return F.transform(F.array(value), body)[0]


def _scan(items: Column, start: Column, step, kind: str) -> Column:
    """What ``step`` gives for each item in turn, without nulls, as an array of ``kind``.

    ``step(state, item)`` returns the next state and the item's result. Results
    are gathered block by block, since appending to a long array copies it.
    """
    none = F.array().cast(f"array<{kind}>")

    def within(state, item):
        after, result = step(state["state"], item)
        kept = F.when(result.isNotNull(), F.array_append(state["found"], result)).otherwise(state["found"])
        return F.struct(after.alias("state"), kept.alias("found"))

    def over(items):
        def add(state, first):
            block = F.aggregate(F.slice(items, first, SCAN_BLOCK), F.struct(state["state"].alias("state"), none.alias("found")), within)
            return _let(block, lambda b: F.struct(b["state"].alias("state"), F.array_append(state["found"], b["found"]).alias("found")))

        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("found"))
        firsts = F.sequence(F.lit(1), F.size(items), F.lit(SCAN_BLOCK))
        return F.when(F.size(items) > 0, F.aggregate(firsts, begin, add, lambda s: F.flatten(s["found"]))).otherwise(none)

    return _let(items, over)


def _spans(text: Column, pattern: str, passes) -> Column:
    """Spans (start, stop, hit) of the matches for which ``passes`` holds.

    Splitting at the pattern gives the texts between the matches, so adding up
    lengths gives each match's place in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)

    def step(at, pair):
        start = at + pair["gap"]
        stop = start + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"), pair["hit"].alias("hit"))
        return stop, F.when(pair["hit"].isNotNull() & passes(pair["hit"]), span)

    spans = _scan(F.arrays_zip(between.alias("gap"), found.alias("hit")), F.lit(0), step, "struct<start:int,stop:int,hit:string>")
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:int,stop:int,hit:string>>"))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy (bits per character) of any ``window`` characters of an ASCII string.

    As the window moves, one character comes in and one goes out. Only their
    counts change, so the sum of c * log2(c) over all counts changes by their
    terms only. It is kept in whole units of 2^-32, so that no error adds up.
    """
    terms = F.array(*[F.lit(round(c * math.log2(c) * UNIT) if c else 0).cast("long") for c in range(window + 1)])
    term = lambda count: F.element_at(terms, count + 1)
    entropy = lambda total: math.log2(window) - total / (UNIT * window)

    def most_of(codes):
        def step(state, i):
            # What the window holds before and after the move.
            shared = F.slice(codes, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
            count = lambda code: F.size(F.filter(shared, lambda c: c == code))
            change = lambda n: term(n + 1) - term(n)
            came = _let(count(F.element_at(codes, i)), change)
            left = F.when(i > window, _let(count(F.element_at(codes, i - window)), change)).otherwise(0)
            before = F.when(i > window, entropy(state["total"])).otherwise(0.0)
            return F.struct((state["total"] + came - left).alias("total"), F.greatest(state["most"], before).alias("most"))

        start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0.0).alias("most"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step,
                           lambda s: F.greatest(s["most"], entropy(s["total"])))

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return F.when(F.char_length(value) >= window, _let(codes, most_of)).otherwise(0.0)


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def looks_secret(value: Column) -> Column:
    """Whether a candidate string is random enough for its character class and not allow-listed."""
    needed = F.when(value.rlike(CLASSES[0][1]), CLASSES[0][2])
    for _, pattern, bits in CLASSES[1:]:
        needed = needed.when(value.rlike(pattern), bits)
    known = value.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    # Every window lies in one of these stretches; the first random one settles it.
    stretches = F.regexp_extract_all(value, F.lit("(?=(.{%d,%d})).{1,%d}" % (WINDOW, 3 * WINDOW - 1, 2 * WINDOW)), F.lit(1))
    random = _let(needed, lambda least: F.exists(stretches, lambda part: window_entropy(part) >= least))
    return F.when(_mixed(value) & ~known, random).otherwise(False)


def _entropy_spans(candidates: Column, base: Column) -> Column:
    """Spans of the random-looking parts of ``candidates`` that lie outside the spans in ``base``.

    Spans of ``base`` are blanked out first, so what stands beside them is
    judged for itself. Of parts within each other only the widest counts.
    """
    def rest(c):
        touching = F.filter(base, lambda b: (b["start"] < c["stop"]) & (c["start"] < b["stop"]))

        def blank(value, b):
            start, stop = F.greatest(b["start"], c["start"]), F.least(b["stop"], c["stop"])
            return F.overlay(value, F.repeat(F.lit(" "), stop - start), start - c["start"] + 1)

        return F.struct(c["start"].alias("at"), F.aggregate(touching, c["hit"], blank).alias("value"))

    def judged(r):
        parts = lambda patterns: F.array_distinct(F.concat(*[_spans(r["value"], p, _mixed) for p in patterns]))
        random = lambda spans: F.filter(spans, lambda s: looks_secret(s["hit"]))
        # The other parts lie within the first ones, and are looked at only if one of these is no secret.
        found = _let(parts(PARTS[:1]), lambda whole: _let(random(whole), lambda found: F.when(
            F.size(found) < F.size(whole), F.concat(found, random(parts(PARTS[1:])))).otherwise(found)))
        return F.array_sort(F.transform(found, lambda s: F.struct((r["at"] + s["start"]).alias("start"),
                                                                  (-r["at"] - s["stop"]).alias("before"))))

    def widest(found):
        def step(reached, s):  # in order of their start, the longest first
            stop = -s["before"]
            return F.greatest(reached, stop), F.when(stop > reached, F.struct(s["start"].alias("start"), stop.alias("stop")))

        return _scan(found, F.lit(0), step, "struct<start:int,stop:int>")

    return F.flatten(F.transform(F.transform(F.transform(candidates, rest), judged), widest))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans), one row per row of ``docs``; spans are sorted.

    A span is a struct (start, order, kind, stop) in code points, ``stop``
    exclusive. The kinds in their order: ``assign`` (a value given to a
    password, token or key), ``access`` (cloud access keys), ``hex`` (long
    hexadecimal runs) and ``entropy`` (strings with a random-looking window,
    without what a span of another kind covers). Matches of one kind never overlap.

    A null text has no spans, like an empty one. Rows are independent of each
    other, so repeated rows give repeated results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    forms = [ASSIGNED, ACCESS_KEY, HEX_RUN]

    def passes(form):
        _, pattern, group, least = form
        return lambda hit: F.char_length(F.regexp_extract(hit, pattern, group)) >= least

    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", *[_spans(F.col("text"), f[1], passes(f)).alias(f[0]) for f in forms],
        _spans(F.col("text"), CANDIDATE, _mixed).alias("candidates"))

    def named(spans, order, kind):
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                     F.lit(kind).alias("kind"), s["stop"].alias("stop")))

    base = F.concat(*[named(F.col(f[0]), i, f[0]) for i, f in enumerate(forms)])
    found = found.select("doc_id", base.alias("base"), "candidates")
    more = named(_entropy_spans(F.col("candidates"), F.col("base")), len(forms), "entropy")
    return found.select("doc_id", F.array_sort(F.concat("base", more)).alias("spans"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; texts without one stay as they are.

    Overlapping spans become one mask. All columns, their order and the
    number of rows stay. Null texts stay null.
    """
    spans = find_secrets(docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text")),
                         "_row", "_text").select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans"))
    text = F.col(f"_row.`{text_col}`")

    def masked(cuts):
        def between(start, stop):  # only the cuts that hold it are looked at
            held = F.slice(cuts, F.floor(start / CUT).cast("int") + 1, F.floor(stop / CUT).cast("int") - F.floor(start / CUT).cast("int") + 1)
            return F.array_join(held, "").substr(start % CUT + 1, stop - start)

        def step(at, span):
            piece = F.concat(between(at, span["start"]), F.when(span["start"] < span["stop"], F.lit(mask)).otherwise(""))
            return F.greatest(at, span["stop"]), F.when(span["start"] >= at, piece)

        end = F.struct(*[F.char_length(text).alias(c) for c in ("start", "stop")])
        edges = F.concat(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))), F.array(end))
        return F.array_join(_scan(edges, F.lit(0), step, "string"), "")

    cuts = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % CUT), F.lit(0))
    clean = F.when(F.size("_spans") > 0, _let(cuts, masked)).otherwise(text)
    return spans.select(*[(clean if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
