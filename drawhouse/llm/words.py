"""Word tokenization and counting, using ASCII whitespace as the delimiter."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK_BYTES = 2**20


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("bigint")


def word_blocks(text: bytes, block_bytes: int = _BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Yield the words of ``text`` in order, one block at a time to limit memory use."""
    start = 0
    while delimiter := _SPACE.search(text, start + block_bytes):
        yield text[start : delimiter.start()].split()
        start = delimiter.end()
    yield text[start:].split()
