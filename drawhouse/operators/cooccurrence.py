"""Item co-occurrence counts, using block matrix multiplication instead of enumerating pairs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, floor

_TILE_SIZE = 64


def count_cooccurrences(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return ``(item_a, item_b, together)`` for items sharing a basket, with ``item_a < item_b``.

    ``item_col`` must hold a dense, zero-based index; duplicate rows count once. The counts are the
    Gram matrix of the basket-by-item matrix. Each basket is packed into one 64-bit mask per tile of
    64 items, and tasks multiply batches of masks tile by tile, so a basket of any size in a
    catalogue of up to 64 items is a single row.
    """
    masks = df.groupBy(basket_col, floor(col(item_col) / _TILE_SIZE).alias("tile")).agg(
        bit_or(expr(f"shiftleft(1L, int(`{item_col}` % {_TILE_SIZE}))")).alias("mask")
    )
    left, right = (
        masks.toDF(basket_col, f"tile_{side}", f"mask_{side}") for side in "ab"
    )
    blocks = left.join(right, basket_col).where("tile_a <= tile_b").drop(basket_col)

    def multiply_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def unpack_bits(column: pd.Series) -> np.ndarray:
            mask_bytes = (
                np.ascontiguousarray(column, dtype="<i8").view(np.uint8).reshape(-1, 8)
            )
            return np.unpackbits(mask_bytes, axis=1, bitorder="little").astype(
                np.float64
            )

        for batch in batches:
            for (tile_a, tile_b), block in batch.groupby(["tile_a", "tile_b"]):
                counts = unpack_bits(block["mask_a"]).T @ unpack_bits(block["mask_b"])
                a, b = np.nonzero(counts)
                items = {
                    "item_a": tile_a * _TILE_SIZE + a,
                    "item_b": tile_b * _TILE_SIZE + b,
                }
                yield pd.DataFrame({**items, "together": counts[a, b].astype(np.int64)})

    return (
        blocks.mapInPandas(
            multiply_blocks, "item_a bigint, item_b bigint, together bigint"
        )
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )
