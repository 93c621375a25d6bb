"""A compact store of token ids, in document order.

Ids are replaced by their rank in the corpus' frequency order, and ranks are written in
one to four whole bytes each. Lengths stand apart from the values: a control byte holds
those of four values, two bits each, so a reader finds all lengths by table lookup and
all values by array arithmetic, without a loop over values.

A store is a folder of two Parquet tables. ``ranks`` (rank, id) is the frequency order.
``blocks`` holds consecutive documents: shard and block number (their order is the order
of documents), ids in the block, control bytes, value bytes, and the documents' ids and
sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.frames import drop_folder, stored, text_slices
from cadence.llm.tokens import encoder
from cadence.operators.joins import broadcast_if_small

BLOCK_IDS = 1_000_000
BLOCKS = "shard int, block int, n_ids long, controls binary, bytes binary, doc_ids binary, nulls binary, sizes binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
# For each control byte, the bytes that its four values take.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    controls = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return controls.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` wrote."""
    lengths = LENGTHS[np.frombuffer(controls, np.uint8)].ravel()[:n]
    first = np.cumsum(lengths) - lengths
    data = np.frombuffer(data, np.uint8)
    values = data[first].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= data[first[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def encoded(documents: DataFrame, tokenizer_file: str, end_id: int | None = None) -> DataFrame:
    """(doc_id, ids): each whole text's ids, and ``end_id`` if given, as little-endian integers
    of the two or four bytes that hold any id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        for batch in text_slices(batches):
            ids, sizes = words.encode(batch.column("text"), end_id)
            data = ids.astype(f"<u{words.id_bytes}").tobytes()
            bounds = np.concatenate([[0], np.cumsum(sizes)]) * words.id_bytes
            column = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids binary")


def frequency_order(ids: DataFrame, id_bytes: int) -> DataFrame:
    """(rank, id) over all rows of :func:`encoded`, most frequent first, ties to the smaller id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column("ids"):
                found = np.bincount(np.frombuffer(row.as_buffer(), f"<u{id_bytes}"), minlength=len(total))
                found[: len(total)] += total
                total = found
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry at most, so a single ordered partition is small.
    order = Window.orderBy(F.desc("n"), "id")
    return counts.select((F.row_number().over(order) - 1).alias("rank"), "id")


def write(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write all documents to a new store at ``path``, in ascending ``doc_id`` order.

    A null text is an empty one: its only id is ``end_id``. Documents without ``doc_id``
    come first; rows that share one stand together, ordered by their ids.
    """
    spark = documents.sparkSession
    ids, scratch = stored(encoded(documents, tokenizer_file, end_id), "ids")
    id_bytes = encoder(tokenizer_file).id_bytes
    frequency_order(ids, id_bytes).write.parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()  # a row per vocabulary entry at most
    rank_of = np.zeros(int(ranks["id"].max()) + 1 if len(ranks) else 0, np.uint32)
    rank_of[ranks["id"]] = ranks["rank"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, held, rows = TaskContext.get().partitionId(), 0, 0, []

        def block() -> pa.RecordBatch:
            sizes = np.array([len(i) for _, i in rows], "<u4")
            controls, data = pack(rank_of[np.concatenate([i for _, i in rows])])
            doc_ids = np.array([d or 0 for d, _ in rows], "<i8")
            nulls = np.packbits([d is None for d, _ in rows])
            values = [shard, number, int(sizes.sum()), controls, data, doc_ids.tobytes(), nulls.tobytes(), sizes.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, SCHEMA.types)], schema=SCHEMA)

        for batch in batches:
            for doc_id, row in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                rows.append((doc_id, np.frombuffer(row.as_buffer(), f"<u{id_bytes}")))
                held += len(rows[-1][1])
                if held >= BLOCK_IDS:
                    yield block()
                    number, held, rows = number + 1, 0, []
        if rows:
            yield block()

    binary = pa.binary()
    SCHEMA = pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("controls", binary), ("bytes", binary), ("doc_ids", binary), ("nulls", binary), ("sizes", binary)]
    )
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    drop_folder(spark, scratch)


def read(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode a store: one row per document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian 32-bit integers, and ``ids`` (on request) the ids themselves.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    id_of = np.zeros(len(ranks), "<u4")
    id_of[ranks["rank"]] = ranks["id"]
    # Where blocks start: sums within each shard, and over the shards before it.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("_n"))
    shards = shards.select("shard", (F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")).alias("_shard_start"))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("shard", "block", within.alias("_within")).join(F.broadcast(shards), "shard")
    starts = starts.select("shard", "block", (F.col("_within") + F.col("_shard_start")).alias("start"))
    names = DOCUMENTS + (", ids array<long>" if with_ids else "")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = id_of[unpack(of["controls"], of["bytes"], of["n_ids"])]
                sizes = np.frombuffer(of["sizes"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                nulls = np.unpackbits(np.frombuffer(of["nulls"], np.uint8), count=len(sizes)).astype(bool)
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * (e - s) : 4 * e]) for s, e in zip(sizes.tolist(), ends.tolist())]
                columns = [pa.array(np.frombuffer(of["doc_ids"], "<i8"), mask=nulls), pa.array(ends - sizes + of["start"]), pa.array(sizes), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in names.split(", ")])

    return blocks.join(broadcast_if_small(starts), ["shard", "block"]).mapInArrow(decode, names)
