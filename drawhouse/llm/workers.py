"""Python worker utilities: code distribution, shared file system access and Arrow batching."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import drawhouse
from drawhouse.sources.folders import Folder
from drawhouse.sources.scratch import create_temp_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 2**22
_initialized_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers and limit the Arrow batch size.

    At Spark's default size, batches of whole documents use hundreds of megabytes outside the
    executor heap. A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(drawhouse.__file__).parent
    # A package imported from an archive was already distributed with ``--py-files``.
    if sc in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_temp_folder(spark, "code")
    zip_name = f"drawhouse-{uuid4().hex}.zip"
    Folder(spark, folder).write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder}/{zip_name}")
    _initialized_contexts.add(sc)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch integer ``(key, value)`` rows, sorted by key, so that no key spans two batches."""
    keys = values = np.empty(0, np.int64)
    for batch in batches:
        if len(keys) and (split_index := np.searchsorted(keys, keys[-1])):
            yield keys[:split_index], values[:split_index]
            keys = keys[split_index:]
            values = values[split_index:]
        keys = np.concatenate([keys, batch[0].to_numpy()])
        values = np.concatenate([values, batch[1].to_numpy()])
    if len(keys):
        yield keys, values
