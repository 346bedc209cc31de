"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a Spark column expression.  Patterns use possessive repeats and
start only where a run of their first characters starts, so that long texts are
read in linear time.  Positions and pieces of texts with many finds are put
together in blocks, since Spark copies an array or text whole to add to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
#: What a context word adds to a score.
CONTEXT_BONUS = 0.4
#: Spans of the stricter patterns stay from this score on.
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    backwards = F.split(F.reverse(digits), "")

    def add(total: Column, place: Column) -> Column:
        digit = F.element_at(backwards, place).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an account number (IBAN) leaves remainder 1 modulo 97."""
    plain = F.upper(F.regexp_replace(iban, "[ -]", ""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(F.ascii(char) < 65, rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


def _byte_parts(address: Column) -> Column:
    return address.rlike(r"^(?:(?:^|\.)0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){4}$")


@dataclass(frozen=True)
class Kind:
    """One pattern.  ``needs`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    score: float = 1.0
    context: str = ""


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        context="mail|contact|write",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _byte_parts, context="ip|address|host|server"),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9](?:[\x20-]?[0-9]){13}",
        lambda value: F.length(_digits(value)).between(14, 19) & luhn(_digits(value)),
        context="card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
        context="phone|call|tel|mobile|fax",
    ),
)

#: Stricter forms that the base patterns miss, such as a card right after a phone number.
MORE_KINDS = (
    Kind(
        "card",
        r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])",
        r"[0-9](?:[\x20-]?[0-9]){13}",
        lambda value: luhn(_digits(value)),
        0.6,
        "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
        r"\+[0-9]",
        score=0.6,
        context="phone|call|tel|mobile|fax",
    ),
    Kind(
        "phone",
        r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
        r"[0-9]{3}[\x20.-][0-9]{4}",
        score=0.2,
        context="phone|call|tel|mobile|fax",
    ),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", mod_97, 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         score=0.3, context="ssn|social security|insurance number"),
)
KIND_ORDER = ("email", "ip", "card", "phone", "iban", "ssn")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once even if inner functions read it for each element."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(block, first)`` for consecutive blocks of the array, about as many as a block has elements."""

    def cut(width: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), width)
        return F.transform(firsts, lambda first: use(F.slice(values, first + 1, width), first))

    return _with(F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int"), cut)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element the sum or maximum, as ``combine`` says, of all up to it; none is below 0."""
    last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
    add = lambda done, value: F.concat(done, F.array(combine(last(done), value)))
    nothing = F.array().cast("array<int>")
    alone = _with(values, lambda v: _blocks(v, lambda block, first: F.aggregate(block, nothing, add)))

    def join(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: add(done, last(block)))
        shift = lambda before: F.transform(blocks, lambda block, i: F.transform(block, lambda v: combine(F.get(before, i), v)))
        return F.flatten(_with(before, shift))

    return _with(alone, join)


def _found(text: Column, kind: Kind) -> Column:
    """All spans of one kind; the lengths of matches and of the texts between them give the positions."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.zip_with(
        matches, F.split(text, kind.pattern, -1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def placed(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
        spans = F.zip_with(pairs, ends, lambda p, end: F.struct(p["value"].alias("value"), p["gap"].alias("gap"), end.alias("end")))
        numbered = F.transform(spans, lambda s, i: s.withField("number", i))
        return F.transform(F.filter(numbered, lambda s: kind.check(s["value"])), lambda s: scored(s, pairs))

    def scored(span: Column, pairs: Column) -> Column:
        # A match has two characters or more, so the text that counts reaches back over few of them.
        first = F.greatest(span["number"] - CONTEXT_CHARS // 2, F.lit(0))
        earlier = F.transform(
            F.slice(pairs, first + 1, span["number"] - first), lambda p: F.right(F.concat(p["gap"], p["value"]), F.lit(CONTEXT_CHARS)))
        near = F.when(F.length(span["gap"]) >= CONTEXT_CHARS, span["gap"]).otherwise(F.concat(F.array_join(earlier, ""), span["gap"]))
        bonus = F.when(F.lower(F.right(near, F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), (span["end"] - F.length(span["value"])).alias("start"), span["end"].alias("end"),
            F.least(F.lit(kind.score) + bonus, F.lit(1.0)).alias("score"))

    found = _with(F.filter(pairs, lambda p: p["value"].isNotNull()), placed)
    return F.when(text.rlike(kind.needs), found).otherwise(F.array().cast(SPAN))


def _apart(spans: Column, known: Column) -> Column:
    """The spans that overlap none of the known ones, which are in order and don't overlap each other."""

    def free(span: Column, known: Column) -> Column:
        # Binary search: how many known spans end before this one starts.
        halve = lambda at, step: F.when(F.get(known, at + step - 1)["end"] <= span["start"], at + step).otherwise(at)
        following = F.aggregate(F.array(*(F.lit(1 << bit) for bit in reversed(range(31)))), F.lit(0), halve)
        return F.coalesce(F.get(known, following)["start"] >= span["end"], F.lit(True))

    return _with(known, lambda known: F.filter(spans, lambda span: free(span, known)))


def _ordered(spans: Column) -> Column:
    """By start, then by kind in their listed order."""
    rank = F.create_map(*(F.lit(x) for i, name in enumerate(KIND_ORDER) for x in (name, i)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"], s["score"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with ``base_spans`` and ``spans``: kind, start, end and score of each find.

    Positions count code points from 0; ends are exclusive.  ``base_spans`` has
    the leftmost matches of the four base patterns that pass their checks.
    ``spans`` adds finds of the stricter patterns that score high enough and do
    not overlap a base find of the same kind.  Null texts count as empty and
    have no finds.  Existing columns of these two names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = reduce(F.concat, (_found(text, kind) for kind in BASE_KINDS))
    relevant = text.rlike("[0-9@]")
    nothing = F.array().cast(SPAN)
    with_base = docs.withColumn("base_spans", F.when(relevant, _ordered(base)).otherwise(nothing))

    def merged(known: Column, kind: Kind) -> Column:
        likely = F.filter(_found(text, kind), lambda span: span["score"] >= MIN_SCORE)
        alike = F.transform(F.filter(known, lambda k: k["kind"] == kind.name), lambda k: F.struct(k["start"], k["end"]))
        return F.concat(known, _apart(likely, F.array_sort(alike)))

    found = with_base.withColumn("spans", F.col("base_spans"))
    for kind in MORE_KINDS:
        found = found.withColumn("spans", F.when(text.rlike(kind.needs), merged(F.col("spans"), kind)).otherwise(F.col("spans")))
    return found.withColumn("spans", _ordered(F.col("spans")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def replaced(spans: Column, reached: Column) -> Column:
        """``reached``: how far the spans up to each one reach."""
        before = lambda i: F.coalesce(F.get(reached, i - 1), F.lit(0))
        starts = F.transform(spans, lambda s, i: F.struct(before(i).alias("after"), s["start"].alias("start"), s["kind"].alias("kind")))
        apart = F.filter(starts, lambda s: s["start"] >= s["after"])
        rest = F.substring(text, F.element_at(reached, -1) + 1, F.length(text))
        return F.concat(F.array_join(_with(apart, lambda apart: _blocks(apart, lambda block, first: joined(block))), ""), rest)

    def joined(block: Column) -> Column:
        start, end = F.get(block, 0)["after"], F.element_at(block, -1)["start"]

        def pieces(part: Column) -> Column:
            gap = lambda s: F.substring(part["text"], s["after"] - part["at"] + 1, s["start"] - s["after"])
            return F.array_join(F.transform(block, lambda s: F.concat(gap(s), F.lit("<"), s["kind"], F.lit(">"))), "")

        return _with(F.struct(F.substring(text, start + 1, end - start).alias("text"), start.alias("at")), pieces)

    reached = lambda spans: _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    changed = _with(spans, lambda spans: _with(reached(spans), lambda reached: replaced(spans, reached)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
