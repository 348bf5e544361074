import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from drawhouse.llm import jobs, recipe, tables
from drawhouse.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunks_of,
    flag_repeated_ngrams,
)
from drawhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS = "doc_id bigint, quality int"


def corrupt_text(text: str) -> str:
    """Insert noise before each space to simulate low-quality text."""
    return text.replace(" ", "### ")


@pytest.fixture(scope="module")
def lessons(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(3, 200)) for _ in range(200)]
    docs = documents(
        spark,
        [(n, text if n % 4 else corrupt_text(text)) for n, text in enumerate(texts)],
    )
    return docs, create_df(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS)


@pytest.fixture(scope="module")
def model(lessons) -> ByteNetwork:
    return fit_quality_model(*lessons, steps=80)


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES, 1000]
)
def test_chunks_cover_every_filter_window(size):
    text = random.Random(size).randbytes(size)
    chunks = [chunk.tobytes() for chunk in chunks_of(text)]
    assert chunks and {len(chunk) for chunk in chunks} == {CHUNK_BYTES}
    for start in range(size):
        assert any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)


@pytest.mark.parametrize("size", [0, 30, 2000])
def test_flags_ngrams_repeated_within_lookback_window(size):
    chunks = chunks_of(bytes(random.Random(size).choices(b"ab\0", k=size)))
    assert flag_repeated_ngrams(chunks).tolist() == [
        [i > 3 and chunk[i - 3 : i + 1] in chunk[max(i - 23, 0) : i] for i in range(96)]
        for chunk in map(bytes, chunks)
    ]


def test_repeated_word_detection_generalizes_to_unseen_words():
    rng = random.Random(4)

    def make_text(label: int) -> bytes:
        # Generate random words; each appears twice in a row when the label is 0.
        words = [
            bytes(rng.choices(range(97, 123), k=rng.randint(4, 9))) for _ in range(40)
        ]
        return b" ".join(word for word in words for _ in range(2 - label))

    labels = np.arange(100) % 2
    network = ByteNetwork.fit(
        [chunks_of(make_text(label)) for label in labels], labels, steps=100
    )
    assert [
        network.probability(make_text(label)) > 0.5 for label in labels
    ] == labels.tolist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = vars(ByteNetwork.fit([], np.empty(0), 0)).values()
    weights = [rng.normal(0, 0.2, array.shape) for array in initial_weights]
    texts = [rng.bytes(250) for _ in range(3)]
    labels = np.array([0.0, 1.0, 1.0])

    def loss(params) -> float:
        probabilities = np.array(
            [ByteNetwork(*params).probability(text) for text in texts]
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = ByteNetwork(*weights).gradients(
        np.stack([*map(chunks_of, texts)]), labels
    )
    for index, gradient in enumerate(gradients):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            array + step if i == index else array for i, array in enumerate(weights)
        ]
        assert loss(perturbed) - loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_scoring_does_not_truncate_long_text(model):
    rng = random.Random(2)
    clean_prefix = random_text(rng, 50_000)
    corrupted = clean_prefix + corrupt_text(random_text(rng, 150_000))
    assert (
        model.probability(corrupted.encode())
        < 0.3
        < model.probability(clean_prefix.encode())
    )


def test_training_is_order_independent_and_ignores_invalid_labels(
    spark, lessons, model
):
    docs, labels = lessons
    bad_labels = create_df(
        spark, [(None, 0), (1, None), (2, 7), (999, 0), (3, 1)], LABELS
    )
    retrained = fit_quality_model(
        with_clashing_columns(docs.repartition(5)),
        labels.union(bad_labels).repartition(3),
        steps=80,
    )
    assert all(map(np.array_equal, vars(model).values(), vars(retrained).values()))


def test_training_sample_respects_row_and_chunk_limits(lessons, monkeypatch):
    docs, labels = lessons
    monkeypatch.setattr(ByteNetwork, "fit", lambda texts, *_: texts)
    sample = fit_quality_model(
        docs.union(docs), labels, sample_rows=30, sample_chunks=2
    )
    assert len(sample) == 30 and max(map(len, sample)) == 2


def test_training_handles_empty_input_and_single_class(spark, lessons):
    docs, labels = lessons
    assert fit_quality_model(docs, labels.limit(0)).probability(
        b"any"
    ) == pytest.approx(0.5)
    assert fit_quality_model(documents(spark, []), labels).probability(
        b""
    ) == pytest.approx(0.5)
    assert (
        fit_quality_model(docs, labels.where("quality = 1"), steps=5).probability(b"#")
        > 0.9
    )


def test_handles_nulls_duplicates_and_clashing_columns(spark, model):
    text = random_text(random.Random(3), 80)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (4, corrupt_text(text)),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", lit("mine")
    )

    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= 1
        assert row.score == pytest.approx(
            model.probability((row.text or "").encode()), abs=1e-5
        )
    filtered_df = drop_low_quality(docs.where("text <> ''"), model)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (3, "mine"),
        (3, "mine"),
        (None, "mine"),
    ]
    assert_clashing_columns_intact(filtered_df)
    assert score_quality(documents(spark, []), model).isEmpty()


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(ByteNetwork, "fit", lambda texts, labels, *_: labels)
    docs = tables.read(spark, sample_dir, "documents")
    labels = docs.select("doc_id", recipe.is_held_out().cast("int").alias("quality"))
    training_labels = recipe.quality_model(docs, labels)
    assert len(training_labels) > 700 and not training_labels.any()


def test_job_is_accurate_on_held_out_documents(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "quality"))
    rows = jobs.quality_classifier(spark, large_dir).collect()
    assert len(rows) == len(read_sample_rows(large_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for label, min_recall in [(1, 0.99), (0, 0.98)]:
        correct = [
            row.predicted == label
            for row in held_out_rows
            if labels[row.doc_id] == label
        ]
        assert np.mean(correct) > min_recall
