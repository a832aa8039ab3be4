"""A store of token ids on disk with keyed access in constant time.

Documents are written in ascending ``doc_id`` order into shards.  A shard is a
folder entry ``<name>.ids``, the raw ids end to end (16 bits each if the
vocabulary allows, else 32), and ``<name>.index``, a minimal perfect hash from
document keys to positions.  The hash places every key in a bit array of its
level where no other key falls and passes the rest to the next level; a key's
slot is the number of bits set before its own.  Slots hold a fingerprint of
the key, so an unknown key is recognised, and where its ids lie.

Files are written by the tasks straight to shared storage under new names.
Only files named by a committed task's row belong to the store, so a repeated
or failed attempt leaves nothing that is ever read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.staging import staged
from farebox.llm.subwords import encoder, vocabulary
from farebox.session import new_work_dir
from farebox.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
NULL_KEY = -(1 << 63)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys, independent for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectIndex:
    """Maps each of n distinct integer keys to its own slot from 0 to n - 1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray):
        self.sizes, self.bits, self.prints = sizes, bits, prints
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectIndex:
        """Build the hash; keys must be distinct."""
        left, sizes, levels = keys, [], []
        while len(left):
            size = 2 * len(left) + 1
            at = (_mixed(left, len(sizes) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]), np.zeros(len(keys), np.uint32))
        index.prints[index._slots(keys)] = _mixed(keys, 0).astype(np.uint32)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + (_mixed(keys[open_keys], level + 1) % np.uint64(size)).astype(np.int64)
            found = self.bits[at]
            slots[open_keys[found]] = self.before[at[found]]
            open_keys = open_keys[~found]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 if its fingerprint is not the one stored there."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _mixed(keys[known], 0).astype(np.uint32)
        return np.where(known, slots, -1)


@dataclass(frozen=True)
class TokenStore:
    """Where the shards lie and what each holds; one entry per shard, in key order."""

    folder: str
    width: int
    shards: tuple[tuple[str, int, int, int], ...]  # name, first key, last key, ids in all shards before


def _write_shard(definition: str, folder: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, keys, lengths = uuid.uuid4().hex, [], []
        end = int(end_id).to_bytes(4, "little")
        store.create_dir(path, recursive=True)
        with encoder(definition) as tool, store.open_output_stream(f"{path}/{name}.ids") as out:
            kind = "<u2" if max(tool.size, end_id + 1) <= 1 << 16 else "<u4"
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = np.frombuffer(tool.encode(text.as_py()) + end, "<u4")
                    out.write(ids.astype(kind).tobytes())
                    keys.append(doc_id.as_py() if doc_id.is_valid else NULL_KEY)
                    lengths.append(len(ids))
        if not keys:
            return
        distinct, first, copies = np.unique(np.array(keys, np.int64), return_index=True, return_counts=True)
        index, ends = PerfectIndex.over(distinct), np.cumsum(lengths)
        order = np.argsort(index.find(distinct))
        packed = io.BytesIO()
        np.savez(
            packed, sizes=index.sizes, bits=np.packbits(index.bits), prints=index.prints,
            first=first[order], copies=copies[order], ends=ends,
        )
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(packed.getvalue())
        row = [TaskContext.get().partitionId(), name, keys[0], keys[-1], int(ends[-1]), int(kind[-1])]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["place", "name", "first", "last", "n_ids", "width"])

    return write


def write_tokens(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> TokenStore:
    """Encode every text, add ``end_id`` and write the ids in ascending doc_id order.

    A null or empty text is its end id alone.  A null doc_id is a key that
    comes first; documents that share a key lie side by side under it.  Only
    one small row per shard reaches the driver.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = staged(
        ordered.mapInArrow(_write_shard(definition, folder, end_id), "place long, name string, first long, last long, n_ids long, width long"), "shards"
    )
    shards, before, width = [], 0, 2
    for row in written.orderBy("place").toLocalIterator():
        shards.append((row["name"], row["first"], row["last"], before))
        before, width = before + row["n_ids"], row["width"]
    return TokenStore(folder, width, tuple(shards))


def _shard_of(store: TokenStore):
    last = [s[2] for s in store.shards]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).fill_null(NULL_KEY)
            yield pa.RecordBatch.from_arrays([pa.array([bisect_left(last, k) for k in keys.to_pylist()], pa.int32()), keys], ["shard", "key"])

    return place


def _read_shard(store: TokenStore, with_ids: bool):
    def read(keys: pa.Table) -> pa.Table:
        shard, wanted = keys["shard"][0].as_py(), np.unique(keys["key"].to_numpy())
        rows: dict[str, list] = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []} | ({"ids": []} if with_ids else {})
        if shard < len(store.shards):
            files, path = fs.FileSystem.from_uri(store.folder)
            name, _, _, before = store.shards[shard]
            with files.open_input_stream(f"{path}/{name}.index") as source:
                saved = np.load(io.BytesIO(source.read()))
            sizes, ends = saved["sizes"], saved["ends"]
            slots = PerfectIndex(sizes, np.unpackbits(saved["bits"], count=int(sizes.sum())).astype(bool), saved["prints"]).find(wanted)
            first, copies = saved["first"], saved["copies"]
            with files.open_input_file(f"{path}/{name}.ids") as payload:
                for key, slot in zip(wanted.tolist(), slots.tolist(), strict=True):
                    for doc in range(first[slot], first[slot] + copies[slot]) if slot >= 0 else ():
                        start = int(ends[doc - 1]) if doc else 0
                        n = int(ends[doc]) - start
                        payload.seek(start * store.width)
                        ids = np.frombuffer(payload.read(n * store.width), f"<u{store.width}").astype("<u4")
                        values = [None if key == NULL_KEY else key, before + start, n, zlib.crc32(ids.tobytes())]
                        for column, value in zip(rows.values(), values + ([ids.astype(np.int32)] if with_ids else []), strict=True):
                            column.append(value)
        kinds = {"ids": pa.list_(pa.int32())}
        return pa.table({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in rows.items()})

    return read


def read_tokens(keys: DataFrame, store: TokenStore, with_ids: bool = True) -> DataFrame:
    """Look up the documents of a ``doc_id`` column and read their ids from the files.

    Returns doc_id, the number of ids stored before the document, its own
    number with the end id, their CRC-32 and, if asked for, the ids.  A key
    asked for twice is returned once, a key held by several documents once for
    each, an unknown key not at all.
    """
    placed = keys.select(F.col("doc_id").cast("long")).mapInArrow(_shard_of(store), "shard int, key long")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return placed.groupBy("shard").applyInArrow(_read_shard(store, with_ids), schema)


def stored_tokens_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to a new store, then read each document back by its key."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    store = write_tokens(docs, vocabulary(VOCABULARY), new_work_dir(spark, "tokens"))
    return read_tokens(docs.select("doc_id"), store, with_ids=False)
