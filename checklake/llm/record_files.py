"""Read and write token ids as length-delimited binary records, with an index for random access.

Records use TFRecord framing, with all numbers little-endian:

    length of the ids in bytes (8) | masked CRC-32C of length (4) | ids | masked CRC-32C of ids (4)

Ids take two bytes each if the vocabulary allows it, otherwise four. The output folder contains the
shard files in `records/`, a Parquet table of record locations in `index/`, and per-shard totals in
`shards/`, which is written last.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from checklake.llm import storage, tokenizing
from checklake.llm.batches import (
    SLICE_BYTES,
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    iter_bounded_slices,
)
from checklake.llm.crc32c import masked_crc32c
from checklake.sources import files
from checklake.sources.scratch import write_table
from checklake.workers import ship_library

HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
FRAME_OVERHEAD_BYTES = HEAD.size + TAIL.size
INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, n_tokens long, tokens_before long"
)
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>, ids_crc32 long"


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def frame_records(payloads: list[bytes]) -> bytes:
    length_crcs = masked_crc32c(
        [struct.pack("<Q", len(payload)) for payload in payloads]
    ).tolist()
    records = zip(payloads, length_crcs, masked_crc32c(payloads).tolist(), strict=True)
    return b"".join(
        part
        for p, length_crc, payload_crc in records
        for part in (HEAD.pack(len(p), length_crc), p, TAIL.pack(payload_crc))
    )


def write_token_records(
    documents: DataFrame, vocabulary: bytes, folder: str, end_id: int
) -> None:
    """Tokenize `text`, append `end_id`, and write one record per row, sorted by ascending `doc_id`.

    `vocabulary` is the content of a `tokenizers` file. Each text becomes one record regardless of
    length; a null or empty text produces only `end_id`. Duplicate rows are preserved, null ids sort
    first, and ties are broken by a hash of the text. Other columns are ignored. Empty input
    produces an empty index. `folder` must be new or empty.
    """
    spark = documents.sparkSession
    ship_library(spark)
    max_token_id = max(end_id, *Tokenizer.from_buffer(vocabulary).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    records_folder = storage.create_empty_folder(spark, f"{folder}/records")
    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_df = (
        documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(_write_shard, vocabulary, records_folder, end_id, id_bytes)
    index = write_table(
        sorted_df.mapInArrow(write_shard, INDEX_SCHEMA), f"{folder}/index"
    )
    # Shard names sort in doc_id order. The unpartitioned window only processes one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = index.groupBy("shard").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("shard_tokens")
    )
    shards.withColumns(
        {
            "shard_start": F.coalesce(
                F.sum("shard_tokens").over(preceding_shards), F.lit(0)
            ),
            "id_bytes": F.lit(id_bytes),
        }
    ).write.parquet(f"{folder}/shards")


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Read records by offset, in stored order or in a random order determined by `seed`.

    `start` is the total token count of all records stored before this one. `ids_crc32` is the
    CRC-32 of the ids as unsigned little-endian 32-bit integers. Only the index is shuffled, never
    the token data. A record that fails checksum validation raises `CorruptRecord`.
    """
    ship_library(spark)
    shards = spark.read.parquet(f"{folder}/shards")
    index = (
        spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").join(shards, "shard")
    )
    index = index.selectExpr(
        "doc_id",
        "shard_start + tokens_before AS start",
        "n_tokens",
        "shard",
        "offset",
        "id_bytes",
    )
    sort_key = "start" if seed is None else F.xxhash64("start", F.lit(seed))
    # Set the partition count explicitly: each index row expands to far more data than Spark estimates.
    n_partitions = max(shards.count(), spark.sparkContext.defaultParallelism)
    sorted_df = index.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
        sort_key
    )
    return sorted_df.mapInArrow(
        partial(_fetch_records, files.qualify_path(spark, f"{folder}/records")),
        RECORD_SCHEMA,
    )


def _write_shard(
    vocabulary: bytes,
    folder: str,
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_name = storage.make_part_file_name(".tfrecord")
    shard_file = None
    offset = 0
    n_tokens = 0
    with ExitStack() as stack:
        for batch in batches:
            shard_file = shard_file or stack.enter_context(
                storage.create(f"{folder}/{shard_name}")
            )
            texts = TextBuffer.of(batch["text"])
            for row_slice in iter_bounded_slices(texts.bounds, tokenizing.SLICE_BYTES):
                ids, bounds = tokenizing.encoder_for(vocabulary).encode(
                    texts.rows(row_slice), end_id
                )
                packed = TextBuffer(
                    ids.astype(f"<u{id_bytes}").view(np.uint8), bounds * id_bytes
                )
                shard_file.write(frame_records(packed.to_arrow().to_pylist()))
                offsets = (
                    offset
                    + packed.bounds
                    + FRAME_OVERHEAD_BYTES * np.arange(len(bounds))
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": pa.repeat(shard_name, packed.count),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(bounds),
                        "tokens_before": n_tokens + bounds[:-1],
                    }
                )
                offset, n_tokens = offsets[-1], n_tokens + len(ids)


def _fetch_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame_sizes = (
            batch["n_tokens"].to_numpy() * batch["id_bytes"].to_numpy()
            + FRAME_OVERHEAD_BYTES
        )
        for row_slice in iter_bounded_slices(
            sizes_to_offsets(frame_sizes), SLICE_BYTES
        ):
            index_batch = batch[row_slice]
            payloads = _decode_frames(
                _read_frames(folder, index_batch, frame_sizes[row_slice]), index_batch
            )
            ids = np.frombuffer(
                b"".join(payloads), f"<u{index_batch['id_bytes'][0]}"
            ).astype("<i4")
            bounds = sizes_to_offsets(index_batch["n_tokens"].to_numpy())
            yield (
                index_batch.select(["doc_id", "start", "n_tokens"])
                .append_column("ids", to_list_array(ids, bounds))
                .append_column("ids_crc32", tokenizing.ids_crc32(ids, bounds))
            )


def _read_frames(
    folder: str, index_batch: pa.RecordBatch, sizes: np.ndarray
) -> list[bytes]:
    """Read raw frames, opening each shard once and coalescing contiguous records into one read."""
    shards = index_batch["shard"].dictionary_encode()
    offsets = index_batch["offset"].to_numpy()
    frames = [b""] * len(sizes)
    for shard_index, shard_name in enumerate(shards.dictionary.to_pylist()):
        rows = np.flatnonzero(shards.indices.to_numpy() == shard_index)
        rows = rows[np.argsort(offsets[rows])]
        gaps = np.flatnonzero(offsets[rows[1:]] != (offsets + sizes)[rows[:-1]]) + 1
        with storage.open_seekable(f"{folder}/{shard_name}") as shard_file:
            for run in np.split(rows, gaps):
                data = shard_file.read_at(int(sizes[run].sum()), int(offsets[run[0]]))
                for row, start in zip(run, offsets[run] - offsets[run[0]], strict=True):
                    frames[row] = data[start : start + sizes[row]].ljust(
                        sizes[row], b"\0"
                    )
    return frames


def _decode_frames(frames: list[bytes], index_batch: pa.RecordBatch) -> list[bytes]:
    payloads = [frame[HEAD.size : -TAIL.size] for frame in frames]
    length_crcs = masked_crc32c([frame[:8] for frame in frames]).tolist()
    payload_crcs = masked_crc32c(payloads).tolist()
    for row, frame in enumerate(frames):
        stored = *HEAD.unpack_from(frame), *TAIL.unpack(frame[-TAIL.size :])
        if stored != (len(payloads[row]), length_crcs[row], payload_crcs[row]):
            raise CorruptRecord(
                f"{index_batch['shard'][row]} at offset {index_batch['offset'][row]}"
            )
    return payloads
