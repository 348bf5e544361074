"""Jobs that run each operator on a full corpus table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    octet_length,
    sha1,
    sha2,
    size,
    struct,
    transform,
)

from drawhouse.llm import recipe, tables
from drawhouse.llm.chat import turns_to_events, format_chats
from drawhouse.llm.columns import text_or_empty
from drawhouse.llm.exact_dedup import exact_duplicate_groups
from drawhouse.llm.identifiers import DETECTORS
from drawhouse.llm.line_dedup import delete_repeated_lines
from drawhouse.llm.mixing import mix_sources
from drawhouse.llm.packing import pack_pieces
from drawhouse.llm.pii import TERM_KIND, sanitize
from drawhouse.llm.quality import score_quality
from drawhouse.llm.simhash import near_duplicate_groups
from drawhouse.llm.top_k import quantize, top_k_inner_products
from drawhouse.llm.warc import read_archive, write_archive
from drawhouse.llm.words import word_count
from drawhouse.operators.joins import salted_join
from drawhouse.sources.scratch import materialize, create_temp_folder


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all conversations with the chat template, and mark the text to train on."""
    return format_chats(turns_to_events(tables.read(spark, data_dir, "conversations")))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record's payload size and digest."""
    archive_dir = create_temp_folder(spark, "warc")
    write_archive(
        tables.read(spark, data_dir, "pages"), archive_dir, revisit_bytes=1000
    )
    records = materialize(
        read_archive(spark, archive_dir).select(
            "page_id",
            "record_type",
            coalesce("refers_to", "record_id").alias("stored_in"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    responses = records.where("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = salted_join(
        revisits, originals, ["stored_in"], spread_by="page_id", how="left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and count the words sampled from each document."""
    docs = tables.read(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    rates = recipe.source_rates(sizes, col("size"))
    sampled_sizes = (
        mix_sources(sizes, rates).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )

    # Wrap the source in a struct to make the join key null-safe.
    key = struct("source").alias("key")
    targets = rates.select(key, "source_size", "target")
    joined = salted_join(
        sizes.select("doc_id", "size", key), targets, ["key"], spread_by="doc_id"
    )
    joined = joined.join(sampled_sizes, "doc_id", "left").fillna({"taken": 0})
    return joined.select("doc_id", "size", "source_size", "target", "taken")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group id."""
    return near_duplicate_groups(
        tables.read(spark, data_dir, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each vector whose id is divisible by 50."""
    vectors = tables.read(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_k_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already occur earlier in the corpus."""
    cleaned = delete_repeated_lines(tables.read(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id",
        "clean_text AS text",
        "removed_lines",
        "to_json(removed_runs) AS removed_runs",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, and bin-pack their pieces into training sequences."""
    pieces = recipe.training_pieces(tables.read(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, and mark the one to keep in each group."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(text_or_empty("text"), 256).alias("text_sha256")
    return exact_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on labels outside the held-out fold, and score every document."""
    docs = tables.read(spark, data_dir, "documents")
    model = recipe.quality_model(docs, tables.read(spark, data_dir, "labels"))
    predicted = (
        (col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = recipe.is_held_out().alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def pii_sanitization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact each document's PII and the terms that reveal it."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    identifiers = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return sanitize(docs).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitized_text",
    )
