"""Exact deduplication that shuffles only the texts that are likely duplicates.

Based on Sanders et al., "Communication Efficient Algorithms for Fundamental Big Data Problems"
(2013). Each partition sends short, sorted, Golomb-coded fingerprints of its texts to the owners of
their hash ranges. An owner responds to each message with a bitmap of the fingerprints it saw more
than once. Partitions read the responses from a shared folder, pass through texts known to be
unique, and shuffle the duplicate candidates for a byte-by-byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from drawhouse.llm import golomb
from drawhouse.llm.columns import (
    input_column_alias,
    alias_input_columns,
    named,
    restore_input_columns,
    text_or_empty,
)
from drawhouse.llm.workers import file_system, prepare_workers
from drawhouse.operators.joins import salted_join, shuffle_partitions
from drawhouse.sources.scratch import materialize, create_temp_folder

_MESSAGE_SCHEMA = "owner int, code binary, sender int"
_RESPONSE_SCHEMA = "owner int, content binary, address string"
_OWNER_CACHE_SIZE = 64


def exact_duplicate_groups(
    docs: DataFrame,
    *,
    spare_bits: int = 10,
    owner_rows: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept`` added.

    Rows with identical text form a group, and the row with the largest id is kept. The false
    positive rate for duplicate candidates is about 1 in ``2 ** spare_bits``, and each owner receives
    at most about ``owner_rows`` fingerprints. Neither setting affects the result.

    * Null text is treated as empty. Long texts are compared in full.
    * Null ids sort first. Fully duplicated rows all count towards the group size, and exactly one
      row is kept even if several tie for the largest id.
    * Empty input returns no rows. Other columns pass through unchanged, except that an added column
      replaces an existing one with the same name.
    """
    df = _with_duplicate_groups(docs, spare_bits, owner_rows, id_column, text_column)
    return restore_input_columns(
        df, docs, **{name: col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    spare_bits: int = 10,
    owner_rows: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` marks as kept, with the original columns."""
    df = _with_duplicate_groups(docs, spare_bits, owner_rows, id_column, text_column)
    return restore_input_columns(df.where("kept"), docs)


@dataclass(frozen=True)
class Exchange:
    """A fingerprint exchange in which owner ``n`` handles ``span`` values starting at ``n * span``.

    The folder stores each partition's sent messages and response bitmaps. Each owner also writes
    its duplicate fingerprints, as a fallback for rows that land in a different partition on a later
    scan, which can happen when the cluster is resized.
    """

    folder: str
    owners: int
    span: int

    @classmethod
    def run(
        cls, df: DataFrame, text: Column, spare_bits: int, owner_rows: int
    ) -> "Exchange":
        """Send the fingerprints of all texts to their owners and persist the responses."""
        spark = df.sparkSession
        row_count = max(1, df.count())
        prepare_workers(spark)
        num_owners = max(shuffle_partitions(df), ceil(row_count / owner_rows))
        span = ceil(min(row_count * 2**spare_bits, 2**62) / num_owners)
        exchange = cls(create_temp_folder(spark, "fingerprints"), num_owners, span)

        sent_path = f"{exchange.folder}/sent"
        response_path = f"{exchange.folder}/mail"
        messages = df.select(exchange._fingerprint(text)).mapInArrow(
            exchange._send, _MESSAGE_SCHEMA
        )
        messages.write.parquet(sent_path, partitionBy="sender")
        by_owner = (
            spark.read.schema(_MESSAGE_SCHEMA).parquet(sent_path).groupBy("owner")
        )
        responses = by_owner.applyInArrow(_build_responses, _RESPONSE_SCHEMA).hint(
            "rebalance", "address"
        )
        responses.write.parquet(response_path, partitionBy="address")
        return exchange

    def is_suspect(self, text: Column) -> Column:
        """Flag duplicate candidates: texts whose fingerprint was sent more than once."""

        @arrow_udf("boolean")
        def flag_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            sent, is_duplicate = self._bitmaps(TaskContext.get().partitionId())
            get_duplicates = lru_cache(_OWNER_CACHE_SIZE)(self._repeats)
            for batch in batches:
                fingerprints = batch.to_numpy()
                indices = np.searchsorted(sent, fingerprints)
                flags = is_duplicate[indices]
                is_unmatched = sent[indices] != fingerprints
                for owner in np.unique(
                    fingerprints[is_unmatched] // self.span
                ).tolist():
                    owner_mask = fingerprints // self.span == owner
                    flags[owner_mask] = np.isin(
                        fingerprints[owner_mask], get_duplicates(owner)
                    )
                yield pa.array(flags)

        return flag_candidates(self._fingerprint(text))

    def _fingerprint(self, text: Column) -> Column:
        return pmod(xxhash64(text), lit(self.owners * self.span))

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition's fingerprints as one message per owner.

        Each fingerprint is sent at most twice, which is enough to detect a duplicate.
        """
        fingerprints = [batch[0].to_numpy() for batch in batches if len(batch)]
        if not fingerprints:
            return
        values, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        owners, starts = np.unique(values // self.span, return_index=True)
        yield pa.record_batch(
            {
                "owner": owners.astype(np.int32),
                "code": [
                    golomb.encode(part % self.span)
                    for part in np.split(values, starts[1:])
                ],
                "sender": np.full(
                    len(owners), TaskContext.get().partitionId(), np.int32
                ),
            }
        )

    def _bitmaps(self, sender: int) -> tuple[np.ndarray, np.ndarray]:
        """Load the sorted fingerprints a partition sent, and their duplicate flags.

        A sentinel larger than any fingerprint is appended to keep lookups in bounds.
        """
        bitmaps = self._read(f"mail/address=sender-{sender}")
        sent, flags = [], []
        for owner, encoded in sorted(self._read(f"sent/sender={sender}").items()):
            sent.append(golomb.decode(encoded) + owner * self.span)
            flags.append(
                np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8))[: len(sent[-1])]
            )
        sentinel = self.owners * self.span
        return np.concatenate([*sent, [sentinel]]), np.concatenate([*flags, [0]]) > 0

    def _repeats(self, owner: int) -> np.ndarray:
        return (
            golomb.decode(self._read(f"mail/address=owner-{owner}")[owner])
            + owner * self.span
        )

    def _read(self, subfolder: str) -> dict[int, bytes]:
        """Read a subfolder's payloads by owner. A partition that sent nothing has no subfolder."""
        filesystem, path = file_system(f"{self.folder}/{subfolder}")
        payloads = {}
        for file in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            if file.extension == "parquet":
                with pq.ParquetFile(file.path, filesystem=filesystem) as parquet:
                    payloads.update(
                        zip(*parquet.read(use_threads=False).to_pydict().values())
                    )
        return payloads


def _build_responses(messages: pa.Table) -> pa.Table:
    """Build an owner's bitmap for each sender, plus its own list of duplicate fingerprints."""
    received = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    fingerprints = np.concatenate(received)
    values, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    flags = np.split(
        counts[inverse] > 1, np.cumsum([len(part) for part in received])[:-1]
    )
    owner = messages["owner"][0]
    addresses = [f"sender-{sender}" for sender in messages["sender"].to_pylist()]
    bitmaps = [np.packbits(part).tobytes() for part in flags]
    return pa.table(
        {
            "owner": pa.repeat(owner, len(bitmaps) + 1),
            "content": [*bitmaps, golomb.encode(values[counts > 1])],
            "address": [*addresses, f"owner-{owner}"],
        }
    )


def _with_duplicate_groups(
    docs: DataFrame, spare_bits: int, owner_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, leaving the input columns aliased."""
    df = alias_input_columns(docs, id=named(id_column))
    content = text_or_empty(input_column_alias(docs, text_column)).cast("binary")
    exchange = Exchange.run(df, content, spare_bits, owner_rows)
    df = df.withColumn("suspect", exchange.is_suspect(content))
    unique_df = df.where("NOT suspect").withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("bigint"), "kept": lit(True)}
    )

    # Group on the raw bytes. The digest is only the key for joining rows back to their group.
    key_cols = {"row": monotonically_increasing_id(), "digest": sha2(content, 256)}
    candidates = materialize(df.where("suspect").withColumns(key_cols))
    groups = candidates.groupBy("digest", content.alias("content")).agg(
        F.max(struct("id", "row")).alias("last"), count("*").alias("group_size")
    )
    verified_df = salted_join(
        candidates, groups.drop("content"), ["digest"], "row"
    ).withColumns({"keep_id": col("last.id"), "kept": col("row") == col("last.row")})
    return unique_df.unionByName(verified_df.select(*unique_df.columns))
