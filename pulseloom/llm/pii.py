"""Finding and masking personal data, in built-in expressions only and without a shuffle.

A recogniser's pattern proposes spans, its validator confirms them, and a context word nearby
raises their score. Patterns use possessive repeats and look-behinds, so that they take linear time
and no stack on any text.
"""

import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from pulseloom.llm.columns import bind, matches, running, text_or_empty

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35
CONTEXT_CHARACTERS = 40


def _digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]", "")


def is_ip_address(candidate: Column) -> Column:
    parts = split(candidate, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def is_card_number(candidate: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        from_right = matches(reverse(digits), ".")
        weighted = transform(
            from_right, lambda digit, i: digit.cast("int") * (i % 2 + 1)
        )
        total = aggregate(
            weighted, lit(0), lambda s, n: s + when(n > 9, n - 9).otherwise(n)
        )
        return length(digits).between(13, 19) & (total % 10 == 0)

    return bind(_digits(candidate), passes_luhn)


def is_phone_number(candidate: Column) -> Column:
    return length(_digits(candidate)).between(9, 15)


def is_iban(candidate: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97, the first four read last and A to Z as 10-35."""

    def extend(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(candidate, lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = aggregate(matches(rotated, "."), lit(0), extend)
    return length(rotated).between(15, 34) & (remainder == 1)


def is_social_security_number(candidate: Column) -> Column:
    """Outside the ranges that the United States never issues."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. With a ``score`` under the minimum, it needs a context word.

    Every match holds one of the characters ``telltale``, so texts without any need no search.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    validator: Callable[[Column], Column] | None = None
    telltale: str = string.digits


_CARD_WORDS = ("card", "credit", "debit", "visa", "mastercard", "amex")
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")

# Forms that are personal data wherever they stand.
BASE_RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        score=0.8,
        context=("email", "e-mail", "contact", "write"),
        telltale="@",
    ),
    Recogniser(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        context=("ip", "address", "host", "server"),
        validator=is_ip_address,
    ),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_WORDS, is_card_number),
    Recogniser("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, _PHONE_WORDS, is_phone_number),
)

RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        kind="iban",
        pattern=r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.8,
        context=("iban", "bank", "account", "transfer"),
        validator=is_iban,
    ),
    # A card number beside another number, which the plain card pattern reads as one long run.
    Recogniser(
        kind="listed_card",
        pattern=(
            r"[0-9](?<![0-9]{2})"
            r"(?:(?<=[0-9][ -][0-9])[0-9]{12,18}+(?![0-9])|[0-9]{12,18}+(?=[ -][0-9]))"
        ),
        score=0.6,
        context=_CARD_WORDS,
        validator=is_card_number,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        context=("ssn", "social security", "taxpayer"),
        validator=is_social_security_number,
    ),
    Recogniser(
        kind="local_phone",
        pattern=r"[(0-9](?<![\w+(].|[0-9][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.3,
        context=_PHONE_WORDS,
    ),
)


def _find_recogniser_spans(
    text: Column, recogniser: Recogniser, min_score: float
) -> Column:
    """One recogniser's spans. Their positions follow from the lengths of matches and gaps."""
    context = rf"(?i)\b(?:{'|'.join(recogniser.context)})\b"

    def locate(found: Column, gaps: Column) -> Column:
        def span(end: Column, i: Column) -> Column:
            reach = lit(CONTEXT_CHARACTERS)
            nearby = concat_ws(" ", right(gaps[i], reach), left(gaps[i + 1], reach))
            score = when(
                nearby.rlike(context), min(1.0, recogniser.score + CONTEXT_BONUS)
            )
            score = score.otherwise(recogniser.score)
            if recogniser.validator:
                score = when(recogniser.validator(found[i]), score)
            return struct(
                (end - length(found[i])).alias("start"),
                end.alias("end"),
                lit(recogniser.kind).alias("kind"),
                score.alias("score"),
            )

        steps = transform(found, lambda match, i: length(gaps[i]) + length(match))
        spans = transform(running(steps, operator.add), span)
        return F.filter(spans, lambda candidate: candidate["score"] >= min_score)

    def with_gaps(found: Column) -> Column:
        spans = bind(split(text, recogniser.pattern), lambda gaps: locate(found, gaps))
        return when(size(found) > 0, spans).otherwise(array())

    return bind(matches(text, recogniser.pattern), with_gaps)


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """``(start, end, kind, score)`` of each confirmed span, by recogniser and then by start.

    Positions count code points from 0, and ends are exclusive. Matches of one kind are leftmost
    and never overlap; one that fails its validator is not tried again in part. Kinds may overlap.
    """
    telltales = sorted(
        {character for each in recognisers for character in each.telltale}
    )
    may_match = reduce(operator.or_, map(text.contains, telltales))
    spans = concat(
        *(
            _find_recogniser_spans(text, recogniser, min_score)
            for recogniser in recognisers
        )
    )
    return when(may_match, spans).otherwise(array())


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with ``[KIND]`` in place of each span; overlapping spans share one mask."""

    def rewrite(ordered: Column, covered: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            before = substr(text, covered[i] + 1, span["start"] - covered[i])
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= covered[i], concat(before, mask))

        rest = substr(text, element_at(covered, -1) + 1)
        return concat_ws("", transform(ordered, piece), rest)

    def mask_all(ordered: Column) -> Column:
        covered = running(array_prepend(ordered["end"], 0), greatest)
        rewritten = bind(covered, lambda ends: rewrite(ordered, ends))
        return when(size(ordered) > 0, rewritten).otherwise(text)

    return bind(sort_array(spans), mask_all)


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with the ``spans`` of personal data in each whole ``text``.

    Every row, repeated or not, is judged alone; null and empty texts have no spans. Other columns
    pass through, except that one named ``spans`` is replaced. An empty table stays empty.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(text_or_empty(), recognisers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked. Other texts, null ones too, stay."""
    spans = detect_pii_spans(text_or_empty(), recognisers, min_score)
    return docs.withColumn("text", mask_spans(col("text"), spans))
