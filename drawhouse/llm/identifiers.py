"""Detect direct identifiers in text, such as email addresses, using built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    flatten,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from drawhouse.llm.arrays import bind, prefix_scan


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one kind of identifier.

    Candidates are the leftmost non-overlapping matches of the Java regex ``pattern``. ``entity``
    normalizes a match to its canonical form, or returns null if it is invalid. ``clue`` is a
    required substring used as a prefilter: texts without it can't match and are skipped.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = lower
    clue: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _normalize_ip_address(match: Column) -> Column:
    octets = transform(split(match, r"\."), lambda octet: octet.try_cast("int"))
    in_range = forall(octets, lambda octet: octet <= 255)
    return when(in_range, array_join(octets.cast("array<string>"), "."))


def _normalize_card_number(match: Column) -> Column:
    def luhn_value(character: Column, index_from_right: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    def validate_digits(digits: Column) -> Column:
        values = transform(split(reverse(digits), ""), luhn_value)
        checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
        return when(length(digits).between(12, 19), when(checksum % 10 == 0, digits))

    return bind(_extract_digits(match), validate_digits)


def _normalize_phone_number(match: Column) -> Column:
    return when(length(_extract_digits(match)).between(9, 15), _extract_digits(match))


# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _normalize_ip_address,
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _normalize_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalize_phone_number, clue="+"),
)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return an array of ``(start, order, end, kind, entity)`` for the valid matches in a text.

    Offsets are in code points and end-exclusive. ``order`` is the detector's index in the list,
    and the array is sorted by start and order. Matches of different kinds may overlap.
    """
    span_arrays = (
        _find(text, detector, order) for order, detector in enumerate(detectors)
    )
    return sort_array(flatten(array_compact(array(*span_arrays))))


def _find(text: Column, detector: Detector, order: int) -> Column:
    """Return the spans of one detector's valid matches, or null if nothing matches.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(detector.kind).alias("kind"),
            detector.entity(match).alias("entity"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = zip_with(
            matches, prefix_scan(deltas, lambda acc, delta: acc + delta), build_span
        )
        return when(
            size(matches) > 0, F.filter(spans, lambda span: span.entity.isNotNull())
        )

    matches = regexp_extract_all(text, lit(detector.pattern), 0)
    return when(text.contains(detector.clue), bind(matches, locate_matches))
