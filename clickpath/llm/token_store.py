"""Store token ids in raw binary shards, with a minimal perfect hash index for key lookups.

A store is a folder containing:

* ``shard-N.bin``: token ids only, in ascending ``doc_id`` order, as little-endian unsigned 16-bit
  integers, or 32-bit if the vocabulary requires it.
* ``index-N.mph``: the index for keys that hash to partition N: the key count (64 bits), the pilots
  of a perfect hash function, and one ``SLOT_TYPE`` record per key. Slots hold a fingerprint instead
  of the key, so lookups of unknown keys have a false positive rate of one in 2^64.
* ``keys``: a Parquet table of the keys, for enumerating all documents.
* ``store.json``: the token id dtype and the number of index partitions. It is written last.

A key is a ``doc_id`` and a ``copy`` number, which is 0 unless the id is duplicated.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)
from tokenizers import Tokenizer

from clickpath.llm import arrays, perfect_hash
from clickpath.llm.columns import valid_utf8_text, compute_partition_offsets
from clickpath.llm.encoding import ENCODE_BYTES, ID_TYPE, task_encoder
from clickpath.llm.perfect_hash import PILOT_TYPE
from clickpath.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    open_file,
    stage,
    task_file,
)
from clickpath.operators.ordering import Sort, apply_by_key
from clickpath.operators.scans import row_number
from clickpath.session import estimate_num_tasks
from clickpath.sources import files

SLOT_TYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("offset", "<i8"),
        ("n_tokens", "<u4"),
        ("start", "<i8"),
    ]
)
# Layout of a key's 16-byte MD5 digest.
_DIGEST_TYPE = np.dtype([("part", ">u4"), ("route", ">u4"), ("fingerprint", ">u8")])
_COUNT_TYPE = np.dtype("<u8")
_LOCATION_FIELDS = SLOT_TYPE.names[1:]
_BATCH_TOKENS = 1 << 21


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    index_keys: int = 1_000_000,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder.

    Writes one shard per shuffle partition and at most about ``index_keys`` keys per index
    partition. A null or empty text is stored as just ``end_id``. A null id is a valid key and sorts
    first. Rows with duplicate ids are all kept, numbered as copies 0, 1, ... in text hash order.
    Other columns are ignored, and empty input produces a store with no keys.
    """
    spark = docs.sparkSession
    folder = files.ensure_empty_folder(spark, folder)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    # The last two columns let a skewed id, or even a heavily duplicated row, span multiple shards.
    sort_cols = ["doc_id", "digest", "origin"]
    texts = (
        docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
        .withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    options = {
        "folder": folder,
        "path": tokenizer_path,
        "end_id": end_id,
        "id_type": id_type,
    }
    schema = "doc_id long, shard long, offset long, n_tokens long"
    locations = stage(map_batches(texts, _write_shard, schema, **options))
    entries = stage(
        apply_by_key(locations, "doc_id", _number_duplicates)
        .join(
            compute_partition_offsets(locations, "shard", F.sum("n_tokens"), "before"),
            "shard",
        )
        .withColumn("start", col("before") + col("offset"))
    )

    n_parts = estimate_num_tasks(spark, entries.count(), index_keys)
    partitioned = _repartition_by_index_part(entries, n_parts)
    written_parts = map_batches(partitioned, _write_indexes, "part long", folder=folder)
    for empty_part in (
        spark.range(n_parts).subtract(stage(written_parts)).toLocalIterator()
    ):
        files.create_file(
            spark, _index_file(folder, empty_part.id), bytes(_COUNT_TYPE.itemsize)
        )
    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    metadata = {"id_type": id_type, "index_parts": n_parts}
    files.create_text(spark, f"{folder}/store.json", json.dumps(metadata))
    return TokenStore(folder)


class TokenStore:
    """Reader for a completed store, with point lookups without Spark and bulk lookups with it."""

    def __init__(self, folder: str):
        with open_file(f"{folder}/store.json") as file:
            metadata = json.load(file)
        self.folder = folder
        self.id_type = np.dtype(metadata["id_type"])
        self.index_parts = metadata["index_parts"]

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads at any store size."""
        key = f"{copy}" if doc_id is None else f"{copy}/{doc_id}"
        digest = np.frombuffer(
            hashlib.md5(key.encode(), usedforsecurity=False).digest(), _DIGEST_TYPE
        )
        part, bucket_hash, fingerprint = digest.item()
        with open_file(
            _index_file(self.folder, part % self.index_parts), SLOT_TYPE.itemsize
        ) as index:
            if not (n_keys := _read_array(index, 0, _COUNT_TYPE).item()):
                return None
            n_buckets = perfect_hash.bucket_count(n_keys)
            pilot = _read_array(
                index, bucket_hash % n_buckets, PILOT_TYPE, skip=_COUNT_TYPE.itemsize
            )
            slot_id = perfect_hash.compute_slots(
                pilot, digest["fingerprint"], n_keys
            ).item()
            slots_start = _COUNT_TYPE.itemsize + n_buckets * PILOT_TYPE.itemsize
            (slot,) = _read_array(index, slot_id, SLOT_TYPE, skip=slots_start)
        if slot["fingerprint"] != fingerprint:
            return None
        with open_file(
            _shard_file(self.folder, slot["shard"]), SLOT_TYPE.itemsize
        ) as shard:
            return _read_array(
                shard, int(slot["offset"]), self.id_type, int(slot["n_tokens"])
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up ``doc_id`` and ``copy`` (0 if absent) in the index and read those documents.

        Returns the key columns with ``start`` (the global token offset), ``n_tokens`` and ``ids``
        (little-endian 32-bit). Requested keys are deduplicated, and unknown keys are omitted.
        """
        copy = col("copy") if "copy" in keys.columns else lit(0)
        lookup_keys = keys.select(
            col("doc_id").cast("long"), copy.cast("long").alias("copy")
        )
        partitioned = _repartition_by_index_part(
            lookup_keys.distinct(), self.index_parts
        )
        schema = ", ".join(
            f"{name} long" for name in ("doc_id", "copy", *_LOCATION_FIELDS)
        )
        locations = stage(
            map_batches(partitioned, _look_up, schema, folder=self.folder)
        )
        # The rows are tiny but trigger large reads, so base parallelism on shards, not row size.
        n_tasks = estimate_num_tasks(
            keys.sparkSession, locations.select("shard").distinct().count(), 1
        )
        sorted_df = locations.repartitionByRange(n_tasks, "start").sortWithinPartitions(
            "start"
        )
        schema = "doc_id long, copy long, start long, n_tokens long, ids binary"
        return map_batches(
            sorted_df, _read_ids, schema, folder=self.folder, id_type=self.id_type
        )


def _number_duplicates(entries: DataFrame, sort: Sort) -> DataFrame:
    numbered = (
        sort(entries, ["doc_id"], ["shard", "offset"]).scan(copy=row_number()).rows
    )
    return numbered.withColumn("copy", (col("copy") - 1).cast("long"))


def _repartition_by_index_part(keys: DataFrame, n_parts: int) -> DataFrame:
    digest = md5(concat_ws("/", "copy", "doc_id"))
    part = conv(substring(digest, 1, 8), 16, 10).cast("long") % n_parts
    hashed = keys.withColumns({"digest": unhex(digest), "part": part})
    return hashed.repartition(n_parts, "part").sortWithinPartitions("part")


def _write_shard(
    batches: Batches, folder: str, path: str, end_id: int, id_type: str
) -> Iterator[Columns]:
    batches = arrays.split_batches(batches, "text", ENCODE_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with task_file(_shard_file(folder, shard)) as file:
        for batch in chain([first_batch], batches):
            ids, bounds = task_encoder(path).encode(batch["text"], end_id)
            file.write(ids.astype(id_type).tobytes())
            offsets = tokens_written + bounds[:-1]
            yield batch["doc_id"], np.full(len(batch), shard), offsets, np.diff(bounds)
            tokens_written += len(ids)


def _write_indexes(batches: Batches, folder: str) -> Iterator[Columns]:
    for entries in arrays.rebatch_by_group(batches, "part"):
        part = entries["part"][0].as_py()
        n_keys = len(entries)
        bucket_hashes, fingerprints = _key_hashes(entries)
        pilots = perfect_hash.find_pilots(bucket_hashes, fingerprints)
        slot_ids = perfect_hash.compute_slots(
            pilots[bucket_hashes % len(pilots)], fingerprints, n_keys
        )
        slots = np.empty(n_keys, SLOT_TYPE)
        slots["fingerprint"][slot_ids] = fingerprints
        for name in _LOCATION_FIELDS:
            slots[name][slot_ids] = entries[name].to_numpy()
        with task_file(_index_file(folder, part)) as file:
            for section in (np.array(n_keys, _COUNT_TYPE), pilots, slots):
                file.write(section.tobytes())
        yield ([part],)


def _look_up(batches: Batches, folder: str) -> Iterator[Columns]:
    loaded_part = None
    for batch in batches:
        for start, end in pairwise(arrays.run_bounds(batch["part"].to_numpy())):
            keys = batch.slice(start, end - start)
            if loaded_part != (part := keys["part"][0].as_py()):
                loaded_part, (pilots, slots) = part, _load_index(
                    _index_file(folder, part)
                )
            if len(slots):
                bucket_hashes, fingerprints = _key_hashes(keys)
                slot_ids = perfect_hash.compute_slots(
                    pilots[bucket_hashes % len(pilots)], fingerprints, len(slots)
                )
                is_match = slots["fingerprint"][slot_ids] == fingerprints
                location = [
                    slots[name][slot_ids[is_match]] for name in _LOCATION_FIELDS
                ]
                yield *keys.select(["doc_id", "copy"]).filter(
                    is_match
                ).columns, *location


def _read_ids(batches: Batches, folder: str, id_type: np.dtype) -> Iterator[Columns]:
    for batch in batches:
        shards, offsets, counts = (
            batch[name].to_numpy() for name in _LOCATION_FIELDS[:3]
        )
        batch_bounds = arrays.run_bounds(np.cumsum(counts) // _BATCH_TOKENS)
        for start, end in pairwise(np.union1d(arrays.run_bounds(shards), batch_bounds)):
            with open_file(_shard_file(folder, shards[start])) as shard:
                ids = [
                    _read_array(shard, offset, id_type, count).astype(ID_TYPE).tobytes()
                    for offset, count in zip(offsets[start:end], counts[start:end])
                ]
            rows = batch.slice(start, end - start).select(
                ["doc_id", "copy", "start", "n_tokens"]
            )
            yield *rows.columns, ids


def _load_index(path: str) -> tuple[np.ndarray, np.ndarray]:
    with open_file(path) as index:
        n_buckets = perfect_hash.bucket_count(_read_array(index, 0, _COUNT_TYPE).item())
        pilots = np.frombuffer(index.read(n_buckets * PILOT_TYPE.itemsize), PILOT_TYPE)
        return pilots, np.frombuffer(index.read(), SLOT_TYPE)


def _key_hashes(keys: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    digests = arrays.flatten_bytes(keys["digest"])[0].view(_DIGEST_TYPE)
    return digests["route"].astype(np.uint64), digests["fingerprint"].astype(np.uint64)


def _read_array(
    file: BinaryIO, start: int, dtype: np.dtype, count: int = 1, skip: int = 0
) -> np.ndarray:
    """Read ``count`` values from index ``start`` of an array stored at byte offset ``skip``."""
    file.seek(skip + start * dtype.itemsize)
    return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _index_file(folder: str, part: int) -> str:
    return f"{folder}/index-{part:06d}.mph"
