"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from drawhouse.llm.columns import named, text_or_empty
from drawhouse.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")

_ID_LISTS = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 2**20
_MAX_CACHED_BYTES = 2**25
_BYTES_PER_STEP = 2**21
_TEXTS_PER_CALL = 128


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and return pieces as ``doc_id, piece, start, length, ids``.

    Only documents longer than ``max_tokens`` are split, into full pieces and a remainder. ``start`` is
    the piece's token offset in the document. ``ids`` holds little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is the path to a ``tokenizers`` library file on the driver. Set ``by_word`` if
    the tokenizer discards whitespace and never merges across it. Each word is then encoded once and
    cached, which produces the same ids much faster.

    * Null or empty text produces only ``end_id``. Long texts are not truncated.
    * Every row is treated as a document, even with a null or duplicate id.
    * Empty input returns no rows. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    prepare_workers(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    text = make_valid_utf8(text_or_empty(text_column))
    texts = docs.select(named(id_column).alias("doc_id"), text.alias("text"))
    tokenize = partial(
        _tokenize_batches,
        definition=definition,
        by_word=by_word,
        max_tokens=max_tokens,
        end_id=end_id,
    )
    id_type = texts.dtypes[0][1]
    return texts.mapInArrow(
        tokenize,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Encodes an array of texts as an array of token id lists, without adding special tokens."""

    def __init__(self, definition: str, max_cached_words: int = _MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = max_cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a whole. Works with any tokenizer."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        return pa.array(
            [encoding.ids for batch in batches for encoding in encode(batch)], _ID_LISTS
        )

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text word by word using the cache, and concatenate the token ids."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing only the cache misses."""
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self.whole(words.take(misses))])

        ids = self._ids.take(cache_indices)
        while len(self._words) > self._limit or self._ids.nbytes > _MAX_CACHED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> Encoder:
    """Return one shared encoder per worker process, so its word cache is reused across tasks."""
    # Spark already runs one task per core; extra threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    by_word: bool,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = _worker_encoder(definition.value)
    encode = encoder.by_word if by_word else encoder.whole
    for batch in batches:
        sub_batch_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BYTES_PER_STEP
        )
        for start, end in pairwise(
            [*np.unique(sub_batch_ids, return_index=True)[1], len(batch)]
        ):
            docs = batch[start:end]
            yield _split_into_pieces(
                docs["doc_id"], encode(docs["text"]), max_tokens, end_id
            )
            pa.default_memory_pool().release_unused()


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    doc_lengths = np.diff(offsets) + 1

    doc_indices = np.repeat(
        np.arange(len(doc_lengths)), (doc_lengths + max_tokens - 1) // max_tokens
    )
    piece_indices = np.arange(len(doc_indices)) - np.searchsorted(
        doc_indices, doc_indices
    )
    piece_lengths = np.minimum(
        max_tokens, doc_lengths[doc_indices] - piece_indices * max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": [
                piece.tobytes()
                for piece in np.split(tokens, np.cumsum(piece_lengths)[:-1])
            ],
        }
    )
