"""PII sanitization: redact direct identifiers and the terms that could reveal them.

Masking an address is of little use if a name beside it occurs almost only with that address.
Following Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization"
(2016), a term ``t`` discloses ``PMI(c; t) = log(p(c | t) / p(c))`` about a protected entity ``c``,
out of its total information content ``IC(c) = -log p(c)``. Probabilities are document frequencies
divided by the total document count. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from drawhouse.llm.arrays import Slicer, bind, contains_sorted, prefix_scan, with_slicer
from drawhouse.llm.columns import (
    alias_input_columns,
    restore_input_columns,
    text_or_empty,
)
from drawhouse.llm.identifiers import DETECTORS, Detector, find_identifiers
from drawhouse.operators.joins import salted_join
from drawhouse.operators.rows import with_pushdown_barrier
from drawhouse.sources.scratch import Scratch, materialize

Generalizer = Callable[[Column], Column]

TERM_KIND = "term"

_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}++"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)


def leading_characters(term: Column) -> Column:
    """Generalize a code or name to its prefix: "10115" to "10*". Return null for short terms."""
    return when(length(term) > 3, concat(left(term, lit(2)), lit("*")))


def sanitize(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.9,
    min_documents: int = 1,
    generalize: Generalizer = leading_characters,
    text_column: str = "text",
) -> DataFrame:
    """Return all rows of ``docs``, adding ``spans`` and ``sanitized_text``.

    The protected entities are the identifiers found by ``detectors``, and each is replaced by its
    kind, as in "[email]". A term is a lowercased run of letters and digits. It co-occurs with an
    entity in every document that contains both, at any distance. It is revealing if they co-occur
    in at least ``min_documents`` documents and it discloses at least the fraction
    ``max_disclosure`` of the entity's information content. In those documents, every occurrence of
    the term is replaced by the result of ``generalize``, or by "[term]" if that is null or still
    revealing. Documents without identifiers are unchanged.

    ``spans`` lists ``(kind, start, end, replacement)`` sorted by start, then by kind in detector
    order with terms last. Offsets are in code points and end-exclusive.

    * Null text is treated as empty. Long texts are not truncated.
    * Every row counts as a document, including duplicates; no id column is required.
    * Empty input returns no rows. Other columns pass through unchanged, except that added columns
      overwrite existing ones with the same name.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("max_disclosure must be above 0 and at most 1")
    text = col("text")
    df = alias_input_columns(docs, text=text_or_empty(text_column))
    scanned = with_pushdown_barrier(
        df.withColumn("found", find_identifiers(text, detectors)), "found"
    )
    pii_docs = scanned.where(size("found") > 0).withColumn(
        "row", monotonically_increasing_id()
    )
    pii_docs = materialize(pii_docs)

    num_docs = df.count()

    def is_revealing(pair_count: Column) -> Column:
        return (pair_count >= min_documents) & (
            _disclosure_score(num_docs, pair_count) >= max_disclosure
        )

    terms = _candidate_terms(regexp_extract_all(text, lit(_TERM), 0), generalize)
    with Scratch(docs.sparkSession) as scratch:
        doc_terms = scratch.keep(pii_docs.select("row", explode(terms).alias("clue")))
        doc_terms = salted_join(
            doc_terms,
            _document_frequencies(df, terms, "clue"),
            ["clue"],
            spread_by="row",
        )
        candidates = doc_terms.join(_representative_entities(pii_docs, scratch), "row")
        # Prune early: the lower document frequency bounds the co-occurrence count, and most pairs
        # miss the threshold even at that bound.
        candidates = scratch.keep(
            candidates.where(is_revealing(least("with_entity", "with_clue")))
        )
        pairs = candidates.groupBy("entity", "clue", "with_entity", "with_clue").count()
        pairs = scratch.keep(
            pairs.where(is_revealing(col("count"))).select("entity", "clue")
        )
        by_row = salted_join(
            candidates, pairs, ["entity", "clue"], spread_by="row"
        ).groupBy("row")
        revealing_terms = materialize(
            by_row.agg(sort_array(collect_set("clue")).alias("clues"))
        )

    spans = _find_redaction_spans(text, col("found"), col("clues"), generalize)
    redacted = pii_docs.join(revealing_terms, "row", "left").withColumn("spans", spans)
    new_columns = {
        "spans": col("spans"),
        "sanitized_text": _replace_spans(text, col("spans")),
    }
    redacted = restore_input_columns(
        with_pushdown_barrier(redacted, "spans"), docs, **new_columns
    )
    clean_docs = scanned.where(size("found") == 0)
    return restore_input_columns(
        clean_docs, docs, spans=array().cast(_SPANS_SCHEMA), sanitized_text=text
    ).union(redacted)


def _candidate_terms(terms: Column, generalize: Generalizer) -> Column:
    """Return the distinct lowercased terms and their generalizations."""
    lowercased = transform(array_distinct(terms), lambda term: lower(term))
    candidates = bind(
        lowercased, lambda arr: array_union(arr, transform(arr, generalize))
    )
    return array_compact(candidates)


def _entity_key(span: Column) -> Column:
    return concat(span.kind, lit(":"), span.entity)


def _representative_entities(pii_docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``row, entity, with_entity`` for one entity per group with identical document sets.

    The same terms reveal every entity in a group, so a list of thousands of addresses is paired
    with its terms only once. Document sets are compared by size and a 128-bit hash.
    """
    entities = array_distinct(transform("found", _entity_key))
    doc_entities = pii_docs.select("row", explode(entities).alias("entity"))
    signatures = doc_entities.groupBy("entity").agg(
        count("*").alias("with_entity"),
        bit_xor(xxhash64(lit(1), "row")).alias("high"),
        bit_xor(xxhash64(lit(2), "row")).alias("low"),
    )
    representatives = signatures.groupBy("with_entity", "high", "low").agg(
        F.min("entity").alias("entity")
    )
    return scratch.keep(
        salted_join(
            doc_entities,
            representatives.drop("high", "low"),
            ["entity"],
            spread_by="row",
        )
    )


def _document_frequencies(df: DataFrame, values: Column, name: str) -> DataFrame:
    """Count the rows containing each value. Each ``values`` array must have distinct elements."""
    exploded = df.select(explode(values).alias(name))
    return exploded.groupBy(name).agg(count("*").alias(f"with_{name}"))


def _disclosure_score(num_docs: int, pair_count: Column) -> Column:
    """Return PMI divided by the entity's information content; null if it is in every document."""
    info_content = log(num_docs / col("with_entity"))
    return try_divide(info_content + log(pair_count / col("with_clue")), info_content)


def _find_redaction_spans(
    text: Column, identifiers: Column, revealing_terms: Column, generalize: Generalizer
) -> Column:
    """Return spans for the identifiers and for revealing terms not contained in an identifier."""

    def get_replacement(span: Column) -> Column:
        generalized = generalize(span.entity)
        is_safe = (span.kind == TERM_KIND) & ~contains_sorted(
            revealing_terms, generalized
        )
        return coalesce(
            when(is_safe, generalized), concat(lit("["), span.kind, lit("]"))
        )

    def normalize_if_revealing(term: Column) -> Column:
        return when(contains_sorted(revealing_terms, lower(term)), lower(term))

    def drop_nested_terms(spans: Column) -> Column:
        def null_if_nested_term(span: Column, max_end: Column) -> Column:
            return when((span.kind != TERM_KIND) | (span.end > max_end), span)

        return array_compact(
            zip_with(spans, _running_max_end(spans), null_if_nested_term)
        )

    term_spans = find_identifiers(
        text, [Detector(TERM_KIND, _TERM, normalize_if_revealing)]
    )
    term_spans = transform(
        term_spans, lambda span: span.withField("order", lit(2**31 - 1))
    )
    merged = bind(sort_array(concat(identifiers, term_spans)), drop_nested_terms)
    spans = when(revealing_terms.isNull(), identifiers).otherwise(merged)
    redactions = transform(
        spans,
        lambda span: struct(span.kind, span.start, span.end, get_replacement(span)),
    )
    return redactions.cast(_SPANS_SCHEMA)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    ends = concat(array(lit(0).cast("bigint")), spans["end"])
    return prefix_scan(ends, lambda acc, end: greatest(acc, end))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Return the text with each span replaced. Spans nested in an earlier span are skipped."""

    def apply_replacements(slicer: Slicer, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            segment = concat(slicer(max_ends[index], span.start), span.replacement)
            return when(span.end > max_ends[index], segment)

        suffix = slicer(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return with_slicer(
        text,
        lambda slicer: bind(
            _running_max_end(spans),
            lambda max_ends: apply_replacements(slicer, max_ends),
        ),
    )
