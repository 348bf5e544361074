import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from drawhouse.llm import jobs
from drawhouse.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from drawhouse.llm.tokens import Encoder, token_pieces
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

PIECES = "doc_id bigint, piece int, length bigint"


def reference_pieces(
    docs: list[tuple], tokenizer_file: str, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), max_tokens):
            chunk = np.array(token_ids[start : start + max_tokens], "<u4")
            pieces.append(
                (doc_id, start // max_tokens, start, len(chunk), chunk.tobytes())
            )
    return pieces


def count_gapless_sequences(packed, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_best_two_fit_replaces_smallest_piece_with_better_fitting_pair():
    # Greedy packing alone needs three bins: 5 + 4, 4 + 3 + 2 and 2.
    patterns = list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert patterns == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.just(10**12)))
def test_packs_every_piece_exactly_once_at_any_scale(histogram):
    packed = Counter()
    patterns = list(best_two_fit(histogram, 30))
    for pattern, num_bins in patterns:
        assert num_bins > 0 and sum(pattern.elements()) <= 30
        packed.update({length: count * num_bins for length, count in pattern.items()})
    assert packed == histogram and len(patterns) <= 3 * len(histogram)


def test_encoding_by_word_equals_encoding_whole_texts(tokenizer_file):
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), 50)
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\u0301'sTΣİß7!😀字",
        "<|endoftext|>",
        "'ll",
        "word",
    ]
    for _ in range(500):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6)
        )
        assert encoder.by_word(texts) == encoder.whole(texts)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer_file, name, by_word
):
    tokenizer_path = os.path.join(os.path.dirname(tokenizer_file), name)
    rng = random.Random(2)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(rng, 20_000)),
    ]
    rows += [
        (10 + num_words, " ".join(["a"] * num_words)) for num_words in (62, 63, 64, 127)
    ]
    docs = with_clashing_columns(documents(spark, rows))

    packed = pack_pieces(
        token_pieces(docs, tokenizer_path, max_tokens=64, by_word=by_word), 64
    )
    actual = collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids")
    assert Counter(actual) == Counter(reference_pieces(rows, tokenizer_path, 64))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(packed, 64)
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (
            4 * sum(sequence.lengths) == len(sequence.ids)
            and piece.doc_id in sequence.doc_ids
        )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, either_plan):
    rng = random.Random(3)
    lengths = [min(512, ceil(rng.lognormvariate(4.5, 1))) for _ in range(4000)] + [
        77
    ] * 2000
    pieces = create_df(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECES
    )
    packed = pack_pieces(pieces, 512)
    assert count_gapless_sequences(packed, 512) <= 1.005 * sum(lengths) / 512
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        pack_pieces(pieces.repartition(3), 512)
    )


def test_handles_null_or_zero_lengths_and_clashing_columns(spark):
    pieces = create_df(
        spark, [(1, 0, None), (2, None, 0), (None, None, 4), (None, None, 4)], PIECES
    )
    packed = pack_pieces(
        with_clashing_columns(pieces).withColumn("offset", lit("old")), 8
    )
    assert collect_sorted_rows(packed, "sequence_id", "offset") == [
        (0, 0),
        (0, 4),
        (None, None),
        (None, None),
    ]
    assert_clashing_columns_intact(packed)
    with pytest.raises(ValueError, match="2 pieces are longer than 3"):
        pack_pieces(pieces, 3)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_pieces(token_pieces(documents(spark, []), tokenizer_file)).isEmpty()


def test_job_packing_is_near_optimal_on_sample_data(spark, sample_dir, tokenizer_file):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(docs, tokenizer_file, 2048)
    ]
    packed = jobs.best_fit_packing(spark, sample_dir)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sorted(expected)
    assert (
        count_gapless_sequences(packed, 2048)
        <= ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )
