"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last preserve the input schema, including any extra columns.

Every stage treats null text as empty, processes long text without truncation, and returns an empty
table for empty input. Run it with ``python corpus_pipeline.py run <tables> <output>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from drawhouse.llm import cli, recipe, tables
from drawhouse.llm.exact_dedup import drop_exact_duplicates
from drawhouse.llm.mixing import mix_sources
from drawhouse.llm.packing import pack_pieces
from drawhouse.llm.quality import drop_low_quality
from drawhouse.llm.simhash import drop_near_duplicates
from drawhouse.llm.words import word_count
from drawhouse.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    The prediction depends only on the text, so duplicate rows are all kept or all dropped.
    """
    examples, labels = (
        tables.read(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_low_quality(
        docs, recipe.quality_model(examples, labels), recipe.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null ids sort lowest. Exactly one row is kept in a tie.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the smallest id in each cluster.

    Null ids sort highest. Exactly one row is kept in a tie. Texts without words are
    near-duplicates of each other.
    """
    return drop_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word share. Copies keep the original id.

    Null is treated as its own source, and sources without words are dropped. Rows with the same
    source and id get the same number of copies.
    """
    return mix_sources(docs, recipe.source_rates(docs, word_count(col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk of token ids a position in a training sequence.

    Duplicate rows are each packed. Empty text yields only the end-of-document token.
    """
    return pack_pieces(recipe.training_pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor
    recomputes at most part of one stage. A checkpoint is deleted once the next one is complete.
    """
    docs = tables.read(spark, sf_dir, "documents")
    checkpoint = Scratch(spark)
    for name, stage in STAGES:
        with checkpoint:
            checkpoint = Scratch(spark, name)
            docs = checkpoint.keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main({"run": run})
