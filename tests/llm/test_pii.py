"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, lit, when

from drawhouse.llm import jobs
from drawhouse.llm.identifiers import Detector, find_identifiers
from drawhouse.llm.pii import sanitize
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    assert_runs_no_python,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def normalize_entity(kind: str, match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        octets = [int(octet) for octet in match.split(".")]
        return str(octets) if max(octets) <= 255 else None
    if kind == "card":
        luhn = sum(
            sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
        )
        return digits if 12 <= len(digits) <= 19 and luhn % 10 == 0 else None
    return (
        match.lower() if kind == "email" else digits if 9 <= len(digits) <= 15 else None
    )


def reference_identifiers(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if normalize_entity(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_spans(texts: list[str]) -> list[list[tuple]]:
    """Compute each text's expected PII spans in pure Python, using the default settings."""
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    pairs_by_text = []
    for text in texts:
        terms = [(match[0].lower(), *match.span()) for match in TERM.finditer(text)]
        spans = reference_identifiers(text)
        entities = {
            (kind, normalize_entity(kind, text[start:end]))
            for kind, start, end in spans
        }
        pairs = {(entity, term) for entity in entities for term, *_ in terms}
        term_counts.update({term for term, *_ in terms})
        entity_counts.update(entities)
        pair_counts.update(pairs)
        pairs_by_text.append((terms, pairs))

    def is_revealing(entity, term) -> bool:
        information_content = math.log(len(texts) / entity_counts[entity])
        pair_count = pair_counts[entity, term]
        term_count = term_counts[term]
        return (
            term_count > 0
            and math.log(pair_count / term_count) >= -0.1 * information_content
        )

    results = []
    for text, (terms, pairs) in zip(texts, pairs_by_text):
        identifier_spans = reference_identifiers(text)
        revealing = {term for entity, term in pairs if is_revealing(entity, term)}
        term_spans = [
            ("term", start, end)
            for term, start, end in terms
            if term in revealing
            and not any(s[1] <= start and end <= s[2] for s in identifier_spans)
        ]
        results.append(sorted(identifier_spans + term_spans, key=lambda span: span[1]))
    return results


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def test_identifiers_match_reference_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"a_@.+- ()0é😀\n",
        "a@b.c",
        "1.2",
        ".255",
        "256.",
        "007.",
        "4111",
        "1111 ",
        "+49 30",
    ]
    fragments += [
        "4111-1111-1111-1111",
        "000000000000",
        "99999999999.",
        "123456",
        "9.0.25",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    df = documents(spark, enumerate(texts)).select(
        "text", find_identifiers(col("text"))
    )
    kind_counts = Counter()
    for text, spans in df.collect():
        assert [(s.kind, s.start, s.end) for s in spans] == reference_identifiers(
            text
        ), text
        kind_counts.update(s.kind for s in spans)
    assert min(kind_counts[kind] for kind in PATTERNS) > 10


def test_revealing_terms_are_generalized_or_redacted(spark, either_plan):
    texts = [f"the market note {i} says little" for i in range(60)]
    texts += [
        f"Zorblat Marlowe, the note {i}: zm@example.com, says ZORBLAT" for i in range(3)
    ]
    texts += ["Quillon says little: 10.0.0.1", "Zodiac is no clue without an address"]

    result = sanitize(documents(spark, enumerate(texts)))
    assert [
        text for _, text in collect_sorted_rows(result, "doc_id", "sanitized_text")
    ] == [
        *texts[:60],
        *(f"[term] ma*, the note {i}: [email], says [term]" for i in range(3)),
        "[term] says little: [ip]",
        texts[-1],
    ]
    assert result.where("doc_id = 60").first().spans == [
        ("term", 0, 7, "[term]"),
        ("term", 8, 15, "ma*"),
        ("email", 29, 43, "[email]"),
        ("term", 50, 57, "[term]"),
    ]
    assert_runs_no_python(result)


def test_revealing_term_is_detected_regardless_of_distance_from_identifier(spark):
    filler = "the note says little " * 200
    texts = [f"Zorblat {filler}zm@example.com", f"10.0.0.1 {filler}Quillon"]
    texts += [f"Vexmoor 10.0.0.2 {filler}", f"Vexmoor {filler}10.0.0.2", *[filler] * 20]

    result = sanitize(documents(spark, enumerate(texts)))
    assert [
        text for _, text in collect_sorted_rows(result, "doc_id", "sanitized_text")
    ] == [
        f"[term] {filler}[email]",
        f"[ip] {filler}[term]",
        f"[term] [ip] {filler}",
        f"[term] {filler}[ip]",
        *texts[4:],
    ]


def test_cooccurring_entities_match_reference(spark, either_plan):
    rng = random.Random(1)

    def make_mention(person: int) -> str:
        extras = [
            f"name{person}",
            f"10.0.1.{person // 2}",
            f"town{person // 3}",
            f"user{person}",
        ]
        sampled = rng.sample(extras, rng.randint(1, 4))
        return " ; ".join([f"user{person}@example.org", f"10.0.0.{person}", *sampled])

    people_per_doc = (rng.sample(range(80), rng.randrange(4)) for _ in range(150))
    texts = [
        (" and so on " * 40).join(map(make_mention, people))
        for people in people_per_doc
    ]
    result = collect_sorted_rows(
        sanitize(documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    assert [
        [tuple(span)[:3] for span in spans] for _, spans in result
    ] == reference_spans(texts)


def test_terms_below_min_documents_are_not_redacted(spark):
    texts = ["Quillon: 10.0.0.1", "Zorblat: 10.0.0.2", "Zorblat: 10.0.0.2", "nothing"]
    result = sanitize(documents(spark, enumerate(texts)), min_documents=2)
    sanitized = {text for (text,) in collect_sorted_rows(result, "sanitized_text")}
    assert sanitized == {"Quillon: [ip]", "[term]: [ip]", "nothing"}


@pytest.mark.parametrize("limit, expected", [(0.9, "insulin"), (0.7, "a medicine")])
def test_custom_detectors_taxonomies_and_thresholds(spark, limit, expected):
    texts = (
        ["insulin for diabetes"] * 3
        + ["insulin for sale"] * 3
        + ["aspirin for pain"] * 60
    )
    result = sanitize(
        documents(spark, enumerate(texts)),
        detectors=[Detector("illness", "diabetes|asthma")],
        max_disclosure=limit,
        generalize=lambda term: when(term.isin("insulin", "aspirin"), "a medicine"),
    )
    sanitized = {text for (text,) in collect_sorted_rows(result, "sanitized_text")}
    assert sanitized == {f"{expected} for [illness]", *texts[3:]}


def test_handles_nulls_duplicates_overlapping_spans_and_clashing_columns(spark):
    phone_or_card = "😀 +4111 1111 1117."
    rows = [
        (1, None),
        (2, ""),
        (3, phone_or_card),
        (3, phone_or_card),
        (None, "a@1.2.3.4"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("spans", lit(0))
    result = sanitize(docs)
    assert collect_sorted_rows(result, "doc_id", "sanitized_text", "spans.kind") == [
        (1, "", []),
        (2, "", []),
        *[(3, "😀 [phone].", ["phone", "card"])] * 2,
        (None, "[email]", ["email", "ip"]),
    ]
    assert_clashing_columns_intact(result)


def test_handles_long_character_runs_and_many_identifiers(spark):
    runs = " , ".join(
        ["a" * 300_000 + "@", "1" * 300_000, "1 " * 100_000, "+1" + "(" * 100_000]
    )
    emails = " ".join(f"é user{i}@example.org" for i in range(3000))
    texts = [f"{runs} x@{'y.' * 50_000}z end", emails]
    masked = " , ".join(
        ["[term]@", "[term]", "[term] " * 100_000, "+[term]" + "(" * 100_000]
    )
    assert collect_sorted_rows(
        sanitize(documents(spark, enumerate(texts))), "doc_id", "sanitized_text"
    ) == [
        (0, f"{masked} [email] [term]"),
        (1, " ".join(["[term] [email]"] * 3000)),
    ]


def test_handles_empty_input_and_entity_present_in_every_document(spark):
    assert sanitize(documents(spark, [])).isEmpty()
    result = sanitize(documents(spark, enumerate(["ask a@example.org"] * 4)))
    assert collect_sorted_rows(result, "sanitized_text") == [("ask [email]",)] * 4


def test_job_matches_reference_on_sample_data(spark, large_dir):
    ids, texts = zip(
        *sorted(read_sample_rows(large_dir, "documents", "doc_id", "text"))
    )
    expected = []
    for doc_id, spans in zip(ids, reference_spans(texts)):
        identifier_spans = [span for span in spans if span[0] != "term"]
        counts = (
            sum(span[0] == kind for span in identifier_spans) for kind in PATTERNS
        )
        digest = hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(spans)))
    assert (
        collect_sorted_rows(
            jobs.pii_sanitization(spark, large_dir).drop("sanitized_text")
        )
        == expected
    )
    assert any("term" in row[-1] for row in expected)
