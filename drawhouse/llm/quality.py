"""A quality classifier: fit ``ByteNetwork`` on labelled documents, then score a corpus with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from drawhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunks_of
from drawhouse.llm.columns import (
    alias_input_columns,
    named,
    restore_input_columns,
    text_or_empty,
)
from drawhouse.llm.workers import prepare_workers


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 10_000,
    sample_chunks: int = 32,
    steps: int = 1200,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteNetwork:
    """Train a binary classifier on document text. The result is independent of row order.

    The model is fitted on at most ``sample_rows`` labelled documents, sampled by id hash. Each
    contributes up to ``sample_chunks`` chunks, evenly spaced across its full text, so the sample
    is at most 31 MB by default.

    * Labels are ignored if they are not 0 or 1, match no document or have a null id. Multiple
      labels for a document are averaged.
    * Null text is treated as empty. Documents with the same id share its label.
    * With no labels, the model scores every text 0.5; with a single class, it predicts that class.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        named(id_column), text_or_empty(text_column).cast("binary")
    ).toDF("id", "text")
    doc_labels = labels.select(
        named(id_column), named(label_column).cast("double")
    ).toDF("id", "label")
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    sample_order = [xxhash64(lit(seed), "id"), "id"]
    sampled_labels = (
        doc_labels.join(texts.select("id").distinct(), "id")
        .orderBy(*sample_order)
        .limit(sample_rows)
    )

    examples = texts.join(broadcast(sampled_labels), "id").select(
        "id", "label", _sample_text_chunks(col("text"), sample_chunks).alias("chunks")
    )
    sample = examples.orderBy(*sample_order, "chunks").limit(sample_rows).collect()
    chunks = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return ByteNetwork.fit(
        chunks, np.array([row.label for row in sample], np.float32), steps, seed
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the predicted probability that the label is 1.

    The score depends only on the full, untruncated text, so duplicate texts get the same score.
    Null text is treated as empty, and empty input returns no rows. An existing ``score`` column is
    replaced; other columns are unchanged.
    """
    return restore_input_columns(
        _score_documents(docs, model, text_column), docs, score=col("score")
    )


def drop_low_quality(
    docs: DataFrame,
    model: ByteNetwork,
    threshold: float = 0.3,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, with columns unchanged."""
    return restore_input_columns(
        _score_documents(docs, model, text_column).where(col("score") >= threshold),
        docs,
    )


def _score_documents(
    docs: DataFrame, model: ByteNetwork, text_column: str
) -> DataFrame:
    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    prepare_workers(docs.sparkSession)
    return alias_input_columns(
        docs, score=score_udf(text_or_empty(text_column).cast("binary"))
    )


def _sample_text_chunks(text: Column, max_chunks: int) -> Column:
    def sample_evenly(chunks: np.ndarray) -> bytes:
        return chunks[
            np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks)), dtype=int)
        ].tobytes()

    @arrow_udf("binary")
    def sample_chunks_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sample_evenly(chunks_of(text.as_py())) for text in texts], pa.binary()
        )

    return sample_chunks_udf(text)
