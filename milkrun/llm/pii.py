"""PII detection and masking using only DataFrame functions, with no shuffle.

A regex finds candidate spans, a validator (a checksum, where the PII type has one) confirms them,
and context words raise or lower their scores. The patterns use possessive quantifiers and match
only from the start of a character run, so they run in linear time without stack growth on texts
of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.llm.columns import let, text_or_empty, with_fields

CHARS_BEFORE = 40
CHARS_AFTER = 20
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "isbn",
    "sku",
    "serial",
    "sample",
    "dummy",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _weighted_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn(digit, position)` over the digits, with the rightmost digit at position 0."""
    terms = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: term_fn(d.try_cast("int"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a payment card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return F.when(position % 2 == 1, doubled).otherwise(digit)

    return _weighted_sum(digits, luhn_term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN. The input must not contain spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_mod_11(digits: Column) -> Column:
    """Validate the two check digits of a Brazilian taxpayer number (CPF)."""

    def check_digit_matches(length: int) -> Column:
        total = _weighted_sum(
            F.left(digits, F.lit(length)), lambda digit, i: digit * (i + 2)
        )
        return total * 10 % 11 % 10 == F.substring(digits, length + 1, 1).try_cast(
            "int"
        )

    return check_digit_matches(9) & check_digit_matches(10) & ~digits.rlike(r"^(.)\1*$")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _is_card(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.when(
        _has_digits(min_digits, max_digits)(value), passes_luhn(_extract_digits(value))
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_secret(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


# Country codes keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def _iban_pattern() -> str:
    alternatives = "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{alternatives})\b"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one `kind` of PII.

    `hint` is a cheap prefilter regex; texts that do not match it are skipped. Matches of `pattern`
    are leftmost and non-overlapping, and those that fail the `confirm` validator are dropped. The
    base `score` is raised near any of the `cues` and lowered near any `NEGATIVE_CONTEXT_WORDS`.
    Spans from a `strict` recognizer are reported regardless of score.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    cues: tuple[str, ...]
    strict: bool = False


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=None,
        score=0.7,
        cues=("email", "mail", "contact", "courriel", "correo"),
        strict=True,
    ),
    Recognizer(
        kind="ip",
        hint=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_is_ipv4_address,
        score=0.6,
        cues=("ip", "address", "host", "server", "client"),
        strict=True,
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirm=_is_card(14, 19),
        score=0.7,
        cues=_CARD_CONTEXT_WORDS,
        strict=True,
    ),
    Recognizer(
        kind="phone",
        hint=r"\+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_has_digits(10, 15),
        score=0.6,
        cues=_PHONE_CONTEXT_WORDS,
        strict=True,
    ),
    Recognizer(
        kind="iban",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=_iban_pattern(),
        confirm=lambda value: passes_mod_97(F.translate(value, " ", "")),
        score=0.85,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # The strict patterns match adjacent numbers as a single value, which then fails validation.
    Recognizer(
        kind="card",
        hint="[0-9]{4}",
        pattern=r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)",
        confirm=_is_card(13, 19),
        score=0.55,
        cues=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        hint=r"\([0-9]",
        pattern=r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,5}[ .-][0-9]{4}(?![0-9])",
        confirm=_has_digits(10, 15),
        score=0.55,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        hint="[0-9]{2}",
        pattern=r"(?<![\w+.-])[0-9]{2,5}+(?:[ .-][0-9]{2,8}+){1,4}+(?!\w)",
        confirm=_has_digits(9, 12),
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="cpf",
        hint=r"\.[0-9]",
        pattern=r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        confirm=lambda value: passes_mod_11(_extract_digits(value)),
        score=0.85,
        cues=("cpf",),
    ),
    Recognizer(
        kind="ssn",
        hint="-[0-9]",
        pattern=r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        confirm=None,
        score=0.35,
        cues=("ssn", "social security"),
    ),
    Recognizer(
        kind="secret",
        hint="[0-9]",
        pattern=r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        confirm=_is_secret,
        score=0.3,
        cues=("token", "secret", "password", "key", "apikey", "bearer"),
    ),
)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _running_totals(numbers: Column) -> Column:
    """Compute an array's prefix sums, using blocks to avoid quadratic time on long arrays."""
    block_size = F.floor(F.sqrt(F.size(numbers))).cast("int") + 1
    block_starts = F.sequence(F.lit(1), F.size(numbers) + 1, block_size)

    def compute_prefix_sums(block_totals: Column) -> Column:
        def prefix_sum_at(_: Column, i: Column) -> Column:
            block_idx = F.floor(i / block_size).cast("int")
            block_prefix = F.slice(
                numbers, block_idx * block_size + 1, i % block_size + 1
            )
            return _array_sum(F.slice(block_totals, 1, block_idx)) + _array_sum(
                block_prefix
            )

        return F.transform(numbers, prefix_sum_at)

    return let(
        F.transform(
            block_starts, lambda i: _array_sum(F.slice(numbers, i, block_size))
        ),
        compute_prefix_sums,
    )


def _has_context_word(context: Column, words: Sequence[str]) -> Column:
    escaped = "|".join(rf"\Q{word}\E" for word in words)
    has_match = (
        context.rlike(rf"(?iu)(?<!\p{{L}})(?:{escaped})(?!\p{{L}})")
        if words
        else F.lit(False)
    )
    return has_match.cast("int")


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans for one recognizer.

    Splitting on the pattern yields the gaps between matches. The gaps provide each match's
    context, and their lengths are used to compute its offset.
    """

    def build_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            left_context = F.right(gaps[i], F.lit(CHARS_BEFORE))
            context = F.concat_ws(
                " ", left_context, F.left(gaps[i + 1], F.lit(CHARS_AFTER))
            )
            context_score = _has_context_word(
                context, recognizer.cues
            ) - _has_context_word(context, NEGATIVE_CONTEXT_WORDS)
            score = F.round(recognizer.score + CONTEXT_WEIGHT * context_score, 6)
            span = F.struct(
                (end - F.length(values[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"),
                F.lit(recognizer.strict).alias("strict"),
            )
            return (
                F.when(recognizer.confirm(values[i]), span)
                if recognizer.confirm
                else span
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.array_compact(
            F.transform(let(offset_deltas, _running_totals), build_span)
        )

    matches = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("values"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    return F.when(text.rlike(recognizer.hint), let(matches, build_spans)).otherwise(
        F.array()
    )


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans in a text as structs of `kind`, `start`, `end`, `score` and `strict`.

    Offsets are zero-based code point indices, and `end` is exclusive. Spans are sorted by start,
    then by recognizer order. They may overlap, but a non-strict span is dropped if it is fully
    contained in the previous span.
    """

    def drop_redundant_spans(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                span["strict"]
                | (i == 0)
                | (span["end"] > F.get(sorted_spans, i - 1)["end"])
            )

        fields = ("kind", "start", "end", "score", "strict")
        return F.transform(
            F.filter(sorted_spans, should_keep),
            lambda span: F.struct(*(span[field].alias(field) for field in fields)),
        )

    spans = F.concat(
        *(
            _find_recognizer_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = F.filter(
        spans, lambda span: span["strict"] | (span["score"] >= min_score)
    )
    return let(F.sort_array(accepted_spans), drop_redundant_spans)


def mask(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[email]`.

    `spans` must be sorted. Overlapping spans are merged and use the first span's placeholder.
    """

    def build_boundaries(span: Column, span_idx: Column) -> Column:
        def build_boundary(offset: Column, delta: int) -> Column:
            return F.struct(
                offset.alias("at"), F.lit(delta).alias("step"), span_idx.alias("rank")
            )

        return F.array(
            build_boundary(span["start"], 1), build_boundary(span["end"], -1)
        )

    def build_masked_text(inputs: Column) -> Column:
        chars = inputs["chars"]
        boundaries = inputs["edges"]

        def text_before(boundary: Column, start: Column) -> Column:
            end = F.coalesce(boundary["at"], F.size(chars))
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def render_segment(depth: Column, i: Column) -> Column:
            boundary = boundaries[i]
            placeholder = F.concat(
                F.lit("["), spans[boundary["rank"]]["kind"], F.lit("]")
            )
            return F.when(
                depth == 0, text_before(F.get(boundaries, i + 1), boundary["at"])
            ).when((depth == 1) & (boundary["step"] == 1), placeholder)

        segments = F.transform(let(boundaries["step"], _running_totals), render_segment)
        return F.concat_ws("", text_before(boundaries[0], F.lit(0)), segments)

    inputs = F.struct(
        F.split(text, "").alias("chars"),
        F.sort_array(F.flatten(F.transform(spans, build_boundaries))).alias("edges"),
    )
    return F.when(F.size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `pii_spans` (see `find_spans`) and `masked_text` columns.

    Rows are processed independently, so duplicates get identical results and empty input gives
    empty output. Texts are never truncated; a null or empty text has no spans and is unchanged.
    Existing columns with these names are replaced, and all others pass through, including nulls.
    """
    spans = find_spans(text_or_empty(), recognizers, min_score)
    docs_with_spans = with_fields(docs, F.struct(spans.alias("pii_spans")))
    return docs_with_spans.withColumn(
        "masked_text", mask(F.col("text"), F.col("pii_spans"))
    )
