"""The review wire format.

A review travels as one UTF-8 line of eight fields joined by ``|`` with no
escaping::

    platform|hotel_id|comment|sum_score|clean_score|service_score|security_score|style_score

Fields after the eighth are ignored.  A numeric field is an integer when it
is optional white space, an optional sign, ASCII digits and optional white
space, and fits in 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 8
SCORE_COLUMNS = ("sum_score", "clean_score", "service_score", "security_score", "style_score")

# Risk labels as stored in the alert table: medium risk, high risk.
MEDIUM_RISK = "中等风险"
HIGH_RISK = "高风险"

_SPACE = " \t\r\n"
_INT = r"[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*"
# A whole line whose field 2 and fields 4 to 8 have the integer layout;
# any fields after the eighth are allowed.  (?s): '.' also matches CR/LF.
_NUMBERS_LAID_OUT = rf"(?s)^[^|]*\|{_INT}\|[^|]*\|{_INT}\|{_INT}\|{_INT}\|{_INT}\|{_INT}(\|.*)?$"


def split_fields(line: Column) -> Column:
    """All ``|``-separated fields of a line, trailing empty fields kept."""
    return F.split(line, r"\|", -1)


def layout_ok(line: Column) -> Column:
    """True when field 2 and fields 4 to 8 of the line have the integer layout."""
    return line.rlike(_NUMBERS_LAID_OUT)


def parsed_struct(fields: Column, laid_out: Column) -> Column:
    """Struct of the eight typed fields plus ``reason``, from the line's
    ``fields`` (see :func:`split_fields`) and :func:`layout_ok`.

    ``reason`` is ``too_few_fields`` when fewer than eight fields exist,
    ``bad_number`` when field 2 or one of fields 4 to 8 is not an integer
    (layout checked by one regular expression over the line, range by the
    cast), and NULL for a line that parses.
    """
    n = F.size(fields)

    def number(i: int) -> Column:
        return F.when(laid_out, F.btrim(F.get(fields, i), F.lit(_SPACE)).try_cast("int"))

    hotel = number(1)
    scores = [number(i) for i in range(3, 8)]
    in_range = hotel.isNotNull()
    for s in scores:
        in_range = in_range & s.isNotNull()
    reason = F.when(n < FIELD_COUNT, F.lit("too_few_fields")).when(~in_range, F.lit("bad_number"))
    return F.struct(
        F.get(fields, 0).alias("platform"),
        hotel.alias("hotel_id"),
        F.get(fields, 2).alias("comment"),
        *[s.alias(name) for s, name in zip(scores, SCORE_COLUMNS)],
        reason.alias("reason"),
    )


def _clean_text(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[|\r\n]", " ")


def _number_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def encode_line(
    platform: Column,
    hotel_id: Column,
    comment: Column,
    scores: list[Column],
) -> Column:
    """Wire line of a review; pipes, CR and LF in text become spaces and a
    NULL field becomes empty, so the line always has eight fields."""
    parts = [_clean_text(platform), _number_text(hotel_id), _clean_text(comment)]
    parts += [_number_text(s) for s in scores]
    return F.concat_ws("|", *parts)


def risk_level(sum_score: Column) -> Column:
    return F.when(sum_score == 3, F.lit(MEDIUM_RISK)).otherwise(F.lit(HIGH_RISK))


def strip_ascii_space(c: Column) -> Column:
    return F.btrim(c, F.lit(_SPACE))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters stay as they are."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
