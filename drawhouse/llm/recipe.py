"""Production settings shared by the standalone jobs and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit

from drawhouse.llm.byte_network import ByteNetwork
from drawhouse.llm.mixing import repetition_rates, source_sizes
from drawhouse.llm.quality import fit_quality_model
from drawhouse.llm.tokens import token_pieces
from drawhouse.operators.numbering import number_rows

QUALITY_THRESHOLD = 0.3
FOLDS = 5
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPETITIONS = 3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fold held out from quality model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the quality classifier, excluding the held-out fold."""
    return fit_quality_model(docs, labels.where(~is_held_out()))


def source_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute per-source repetition rates for a mixture the same size as the corpus.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by code point, nulls last.
    """
    sources = number_rows(
        source_sizes(docs, size), [col("source").asc_nulls_last()], "place"
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    return repetition_rates(
        sources.withColumn("weight", weight), max_rate=MAX_REPETITIONS
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with ``token_pieces`` and add ``ids_crc32``, a checksum of each piece's ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces = token_pieces(
        docs,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        max_tokens=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )
