"""Helpers shared by the corpus operators: free column names, intermediate tables in the
cluster's shared folder, and Arrow batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cadence.sources.storage import shared_dir

# Bytes of text handled at once inside a Python worker; temporary arrays take about ten
# times as much.
BATCH_BYTES = 4_000_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark: SparkSession, what: str) -> str:
    """Path of a folder in shared storage that no other run uses."""
    return f"{shared_dir(spark)}/cadence/llm/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame, what: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder in shared storage; return it read back, and the path.

    Computes the plan once and lets later steps survive the loss of executors.
    """
    path = new_folder(df.sparkSession, what)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove an intermediate folder that the caller made with :func:`stored` in this run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of each text, separated by ASCII white space.

    Returns the word numbers of all texts one after another, where each text starts (one
    entry more than there are texts), and the distinct words by number.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    numbers = coded.indices.to_numpy()
    if "" in words:  # white space at either end of a text leaves an empty piece
        full = numbers != words.index("")
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        numbers = numbers[full]
    return numbers, starts, words


def count_bytes(texts: pa.Array, kinds: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's size in bytes, and how many of them are of each kind, a kind being a table
    of 256 flags. ``texts`` has no nulls."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    sums = (np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)]) for kind in kinds)
    return sizes, [np.diff(total[bounds]) for total in sums]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
