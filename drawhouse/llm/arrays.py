"""Column expressions for arrays and long strings that scale roughly linearly with row size."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

Slicer = Callable[[Column, Column], Column]

_CHUNK_CHARS = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan starting from 0, such as a running sum or maximum.

    Spark copies an array on every append, so a plain fold would be quadratic. This uses a
    Hillis-Steele scan: each pass combines every element with an earlier one, doubling the stride.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(value: Column, index: Column) -> Column:
            return combine(coalesce(get(acc, index - stride), lit(0)), value)

        return transform(acc, combine_at_stride)

    return bind(
        numbers.cast("array<bigint>"),
        lambda arr: aggregate(_strides(arr), arr, scan_step),
    )


def with_slicer(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Call ``func`` with a ``(start, end)`` function that slices ``text`` by code point offset.

    ``substring`` scans from the start of the text on every call. To avoid that, the text is split
    once into short chunks, and each slice reads only the chunks it spans.
    """

    def apply_to_chunks(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            # Fetch by index, since ``slice`` would copy all the other chunks as well.
            indices = sequence(first, greatest(first, last))
            selected = transform(indices, lambda index: get(chunks, index))
            chunk_offset = (start % _CHUNK_CHARS).cast("int")
            length = (end - start).cast("int")
            return substring(array_join(selected, ""), chunk_offset + 1, length)

        return func(slice_text)

    return bind(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0), apply_to_chunks
    )


def contains_sorted(values: Column, value: Column) -> Column:
    """Check membership in a sorted, null-free array by binary search. Null yields false."""

    def search(target: Column) -> Column:
        def advance(low: Column, stride: Column) -> Column:
            return when(get(values, low + stride) <= target, low + stride).otherwise(
                low
            )

        candidate = get(values, aggregate(reverse(_strides(values)), lit(0), advance))
        return coalesce(candidate == target, lit(False))

    return bind(value, search)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(concat(matches, array(lit(False))), False) - 1


def collect_in_order(value: Column, order_by: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``."""
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


def _strides(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the array's size."""
    powers = sequence(lit(0), F.length(F.bin(size(values))) - 1)
    return transform(powers, lambda power: call_function("shiftleft", lit(1), power))
