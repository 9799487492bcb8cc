"""Regex-based generators of candidate PII spans, and the features used to score them.

The generators favour recall, and their spans can overlap. Every pattern runs in linear time and without recursion,
so texts of any length are safe. Offsets are zero-based and counted in code points, and the end is exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.llm.expressions import bind, find_all_matches, prefix_scan, total

CONTEXT_CHARS = 32
_MIN_SPAN_LENGTH = 5

# Word stems that typically precede PII (positive cues) or a non-PII number or code (negative cues).
_POSITIVE_CUE_PATTERN = (
    "phone|tel|mobil|cell|fax|call|whatsapp|contact|mail|write|card|karte|carte|tarjeta|visa|iban|account|konto"
    "|ssn|social security|cpf|passport|ip|address|host|client|pass|pwd|secret|token|key|bearer"
)
_NEGATIVE_CUE_PATTERN = "order|invoice|isbn|sku|serial|tracking|ref|version|build|commit|sha|md5|checksum|total|price|page"
_UNIT_PATTERN = r"%|€|\$|£|(?:usd|eur|km|kg|ms|mb|bytes|people|views)\b"
_DATE_PATTERN = r"\A(?:(?:19|20)\d\d[-./]\d\d?[-./]\d\d?|\d\d?[-./]\d\d?[-./](?:19|20)\d\d|(?:19|20)\d\d-(?:19|20)\d\d)\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in ``value`` pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        number = F.ascii(digit) - ord("0")
        return (
            F.when(index % 2 == 0, number)
            .when(number > 4, 2 * number - 9)
            .otherwise(2 * number)
        )

    return (
        total(F.transform(F.reverse(find_all_matches(value, "[0-9]")), weight_digit))
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(value: Column) -> Column:
    return (F.size(F.split(value, "::")) == 2) | (F.size(F.split(value, ":")) == 8)


def _has_key_prefix(value: Column) -> Column:
    return value.rlike(r"\A(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abprs]-)")


def _always_true(_: Column) -> Column:
    return F.lit(True)


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Every match contains ``trigger``, which is used to prefilter the texts.

    A ``well_formed`` match from a ``strict`` generator is always treated as PII, regardless of the model score.
    """

    kind: str
    trigger: str
    pattern: str
    well_formed: Callable[[Column], Column] = _always_true
    strict: bool = False


_DIGIT = "[0-9]"
_AT = r"[@\[(]"
_ASSIGNMENT = "[:=]"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, strict=True
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card, strict=True),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, strict=True
    ),
    CandidateGenerator(
        "email",
        _AT,
        r"(?i)(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+(?:@| @ | ?[\[(]at[\])] ?)"
        r"[\p{L}\d-]{1,63}+(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\p{L}\d-]{1,63}+){1,6}",
    ),
    CandidateGenerator(
        "ip",
        _ASSIGNMENT,
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        _is_ipv6,
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\d)",
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)"
        r"(?:\d{3,5}[ .-]?\d{3,4}|\d\d(?:[ .-]\d\d){3})(?!\d)",
        _is_phone,
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        r"(?<!\d)(?:\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d)(?!\d)",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        _ASSIGNMENT,
        r"""(?i)(?<=[:= "'])(?<=(?:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?)[^\s"',;=]{6,}+""",
    ),
    CandidateGenerator(
        "secret",
        "[0-9_]|AKIA",
        r"(?<![\w-])(?=[a-zA-Z-]*+[\d_]|AKIA)[\w-]{20,}+",
        _has_key_prefix,
    ),
)

FEATURE_NAMES = (
    "generator",
    "well_formed",
    "length",
    "digits",
    "capitals",
    "spaces",
    "dots",
    "dashes",
    "brackets",
    "variety",
    "like_date",
    "dial_prefix",
    "cue",
    "counter_cue",
    "unit_follows",
    "glued_left",
    "glued_right",
)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans as structs of ``start``, ``end``, ``kind``, ``certain`` and ``features``."""

    def find_for_trigger(trigger: str) -> Column:
        matches = (
            _find_generator_matches(text, i)
            for i, gen in enumerate(GENERATORS)
            if gen.trigger == trigger
        )
        return F.when(text.rlike(trigger), F.concat(*matches)).otherwise(F.array())

    def build_candidate(span: Column) -> Column:
        is_strict = span["generator"].isin(
            [i for i, gen in enumerate(GENERATORS) if gen.strict]
        )
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit([gen.kind for gen in GENERATORS])[span["generator"]].alias("kind"),
            (is_strict & span["well_formed"]).alias("certain"),
            _extract_span_features(span).alias("features"),
        )

    spans = F.concat(
        *map(find_for_trigger, dict.fromkeys(gen.trigger for gen in GENERATORS))
    )
    return F.transform(
        F.filter(spans, lambda span: span["end"] - span["start"] >= _MIN_SPAN_LENGTH),
        build_candidate,
    )


def _find_generator_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches, deriving their offsets and context from the gaps between them."""
    generator = GENERATORS[generator_index]

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator_index).alias("generator"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                generator.well_formed(matches[i]).alias("well_formed"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def locate_if_nonempty(matches: Column) -> Column:
        spans = bind(
            F.split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(find_all_matches(text, generator.pattern), locate_if_nonempty)


def _extract_span_features(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def count_matches(pattern: str) -> Column:
        return F.size(find_all_matches(value, pattern))

    def is_preceded_by(stems: str) -> Column:
        return before.rlike(
            rf"(?i)(?<![a-z])(?:{stems})[a-z]{{0,5}}\W++(?:\w{{1,8}}\W++){{0,2}}\z"
        )

    features = {
        "generator": span["generator"],
        "well_formed": span["well_formed"],
        "length": F.length(value),
        "digits": count_matches("[0-9]"),
        "capitals": count_matches("[A-Z]"),
        "spaces": count_matches(" "),
        "dots": count_matches(r"\."),
        "dashes": count_matches("[-_]"),
        "brackets": count_matches(r"[\[(]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))),
        "like_date": value.rlike(_DATE_PATTERN),
        "dial_prefix": value.rlike(r"\A\(?[+0]"),
        "cue": is_preceded_by(_POSITIVE_CUE_PATTERN),
        "counter_cue": is_preceded_by(_NEGATIVE_CUE_PATTERN),
        "unit_follows": after.rlike(rf"(?i)\A ?(?:{_UNIT_PATTERN})"),
        "glued_left": before.rlike(r"(?:[\w/#$€-]|\d[.,])\z"),
        "glued_right": after.rlike(r"\A(?:[\w/(]|[.,-]\d)"),
    }
    return F.struct(*(features[name].cast("int").alias(name) for name in FEATURE_NAMES))
