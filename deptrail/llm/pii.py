"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Everything is column expressions. A kind's pattern cuts the text into matches
and the gaps between them; their lengths give exact positions and the same
pieces put the text back together with the confirmed matches masked.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deptrail.functions.once import evaluate_once


class Kind(NamedTuple):
    name: str
    #: What every match contains; texts without it are not searched further.
    sign: str
    #: Matches at the leftmost place, as long as possible. Possessive
    #: quantifiers and the look behind at the start of a run keep the matcher
    #: from trying every start inside a long run, without changing its matches.
    pattern: str
    confirmed: Callable[[Column], Column]
    #: Words that, shortly before a match, make it more likely personal data.
    context: str
    score: float
    #: Matches scoring less are left alone.
    least: float = 0.0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digits_between(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


def _ip_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _mod97(match: Column) -> Column:
    """Whether an account number's check digits hold: moved to the end, it leaves 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(turned, F.lit(0), lambda rest, char: F.when(
        char >= "A", (rest * 100 + F.ascii(char) - 55) % 97).otherwise((rest * 10 + F.ascii(char) - 48) % 97))
    return rest == 1


KINDS = (
    Kind("email", r"@[A-Za-z0-9-]",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         Column.isNotNull, "mail|contact|write", 0.9),
    Kind("ip", r"[0-9]\.[0-9]",
         r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, "ip|host|server|address", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12}",
         r"[0-9](?:[ -]?[0-9])++",
         lambda match: _digits_between(match, 13, 19) & F.call_function("luhn_check", _digits(match)),
         "card|visa|credit|pay", 0.7),
    Kind("phone", r"\+[0-9]",
         r"\+[0-9][ ().0-9-]+[0-9]", lambda match: _digits_between(match, 9, 15),
         "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", r"[A-Z]{2}[0-9]{2}[ A-Z0-9]",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod97, "iban|account|bank|konto", 0.9),
    Kind("ssn", r"[0-9]-[0-9]{2}-[0-9]",
         r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda match: ~F.substring(match, 1, 3).isin("000", "666") & (F.substring(match, 1, 1) != "9"),
         "ssn|social|security", 0.4, 0.6),
    # A card number beside another number, which a match of the kind card runs into.
    Kind("pan", r"[0-9](?:[ -]?[0-9]){12}",
         r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
         lambda match: F.call_function("luhn_check", _digits(match)), "card|visa|credit|pay", 0.6),
    Kind("secret", r"[A-Za-z0-9_+/-]{20}",
         r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+", lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
         "token|secret|passw|api.?key|access.?key|private.?key|bearer|auth", 0.5, 0.7),
)
BASE_KINDS = ("email", "ip", "card", "phone")
#: Phone numbers come twice: one can begin to match once the card number behind it is masked.
MASKING_ORDER = ("email", "secret", "iban", "phone", "card", "pan", "ip", "ssn", "phone")
#: Pieces whose spans are gathered together.
BLOCK = 256
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3


def _scored(kind: Kind, match: Column, gap: Column) -> Column:
    """The match's score, or null if it is not confirmed or scores too little."""
    near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(kind.context)
    score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0))
    return F.when(kind.confirmed(match) & (score >= kind.least), score)


def _pieces(text: Column, kind: Kind) -> Column:
    """(gap, match, score) for each match, and a last one for the text behind them."""
    gaps = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.zip_with(gaps, matches, lambda gap, match: F.struct(
        gap.alias("gap"), match.alias("match"), _scored(kind, match, gap).alias("score")))
    whole = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("match"),
                             F.lit(None).cast("double").alias("score")))
    return F.when(text.rlike(kind.sign), pieces).otherwise(whole)


def _spans(pieces: Column, kind: Kind) -> Column:
    """Spans in code points, end exclusive, of the pieces that have a score.

    Each step of a fold copies what it carries, so no fold carries more than
    the spans of one block: where blocks start is worked out first.
    """
    def length(piece: Column) -> Column:
        return F.char_length(piece["gap"]) + F.coalesce(F.char_length(piece["match"]), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + length(piece)
        span = F.struct(F.lit(kind.name).alias("kind"), (state["at"] + F.char_length(piece["gap"])).alias("start"),
                        end.alias("end"), piece["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(piece["score"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def block(first: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(
            "array<struct<kind:string,start:int,end:int,score:double>>").alias("spans"))
        return F.aggregate(F.slice(pieces, first, BLOCK), start, step, lambda state: state["spans"])

    firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
    sizes = F.transform(firsts, lambda first: F.aggregate(
        F.slice(pieces, first, BLOCK), F.lit(0), lambda total, piece: total + length(piece)))
    starts = F.aggregate(sizes, F.array(F.lit(0)), lambda found, size: F.concat(
        found, F.array(F.element_at(found, -1) + size)), lambda found: F.slice(found, 1, F.size(found) - 1))
    return F.flatten(F.zip_with(firsts, starts, block))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with `pii`: an array of (kind, start, end, score), by kind as in KINDS, then start.

    Positions count code points. Matches of one kind do not overlap, those of
    different kinds can. A null or empty text has none; rows are otherwise
    left as they are, repeated ones too.
    """
    text = F.coalesce(text_col, F.lit(""))
    names = [f"__{kind.name}" for kind in KINDS]
    found = evaluate_once(docs, **{n: _pieces(text, kind) for n, kind in zip(names, KINDS)})
    return found.withColumn("pii", F.concat(*[_spans(F.col(n), kind)
                                              for n, kind in zip(names, KINDS)])).drop(*names)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with every confirmed match replaced by its kind, as in `<EMAIL>`.

    Kinds are masked one after another, the longest forms first, so that data
    of overlapping kinds is masked as a whole. Null texts stay null.
    """
    def masked(text: Column, kind: Kind) -> Column:
        return F.when(text.isNotNull(), F.array_join(F.transform(
            _pieces(text, kind), lambda piece: F.concat(
                piece["gap"], F.when(piece["score"].isNotNull(), f"<{kind.name.upper()}>")
                .otherwise(F.coalesce(piece["match"], F.lit(""))))), ""))

    names = docs.columns
    docs = docs.withColumn("__text", F.col(text_col))
    kinds = {kind.name: kind for kind in KINDS}
    for kind in map(kinds.get, MASKING_ORDER):
        docs = evaluate_once(docs.withColumnRenamed("__text", "__before"),
                             __text=masked(F.col("__before"), kind)).drop("__before")
    return docs.withColumn(text_col, F.col("__text")).select(*names)
