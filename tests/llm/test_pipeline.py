import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from drawhouse.llm import tables
from drawhouse.sources.scratch import materialize
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

DOCS = "doc_id bigint, text string, source string"


def write_corpus(spark, folder, docs, labels) -> str:
    df = with_clashing_columns(create_df(spark, docs, DOCS))
    pq.write_table(df.toArrow(), folder / "documents.parquet")
    df = create_df(spark, labels, "doc_id bigint, quality int")
    pq.write_table(df.toArrow(), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    texts = [random_text(rng, 6000), *(random_text(rng, 150) for _ in range(119))]
    docs = [(n, text, ["a", "b", None][n % 3]) for n, text in enumerate(texts)]
    # Add synthetic low-quality documents, exact duplicates and near-duplicates.
    docs += [
        (200 + n, random_text(rng, 99).replace(" ", "!! "), "a") for n in range(40)
    ]
    docs += [(300, texts[1], "b"), (301, texts[1], "b"), (301, texts[1], "b")]
    docs += [(400, f"{texts[0]} again", "a"), (None, f"Again {texts[0]}", None)]
    labels = [(n, 1) for n in range(0, 120, 2)] + [(n, 0) for n in range(200, 230)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs, id_counts = tables.read(spark, corpus_dir, "documents"), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        assert_clashing_columns_intact(docs)
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )

    filtered, exact_deduped, near_deduped, mixed = id_counts
    assert filtered == Counter([*range(120), 300, 301, 301, 400, None])
    assert filtered - exact_deduped == Counter([1, 300, 301])
    assert exact_deduped - near_deduped == Counter([400, None])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2

    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(packed_df.where("piece = 0"), "doc_id")
        )
        == mixed
    )
    assert packed_df.where(
        "offset + length > 2048 OR crc32(ids) <> ids_crc32"
    ).isEmpty()


@pytest.mark.parametrize("docs", [[], [(None, None, None), (1, "", "a")]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs, [])).isEmpty()
