"""Packing tokenized documents into as few fixed-length sequences as possible.

Each partition packs its own pieces best-fit, longest first.  Sequences that
are nearly full are finished there.  The others travel up a tree: neighbouring partitions' open
sequences are packed as if they were pieces, again best-fit, until one group
is left.  A partition ends with at most one sequence that is no more than half
full, so what travels is small, and no documents are shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.staging import staged
from farebox.llm.subwords import encoder, vocabulary
from farebox.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
FAN_IN = 16
# Share of its capacity from which a sequence is nearly full and takes nothing more from other partitions.
NEARLY_FULL = 0.99
# Pieces returned at a time, each with up to CAPACITY ids.
OUTPUT_ROWS = 500


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place every length, longest first, in the fullest bin that can take it.

    Returns each item's bin and its offset there.
    """
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    opened = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - room
        left = room - length
        if left:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(chosen)
    return bins, offsets


def _pieces(definition: str, capacity: int, end_id: int, with_ids: bool):
    """Encode a partition's documents, cut the long ones and pack the pieces locally."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(end_id).to_bytes(4, "little")
        rows: list[tuple] = []
        with encoder(definition) as tool:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = tool.encode(text.as_py()) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        kept = zlib.compress(part, 1) if with_ids else None
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), kept))
        if not rows:
            return
        doc_ids, piece, start, length, crc, kept = zip(*rows, strict=True)
        bins, offsets = best_fit(np.array(length, np.int64), capacity)
        bins += TaskContext.get().partitionId() << 32
        for at in range(0, len(rows), OUTPUT_ROWS):
            part = slice(at, at + OUTPUT_ROWS)
            columns = [pa.array(x[part], t) for x, t in ((doc_ids, pa.int64()), (piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64()))]
            columns += [pa.array(bins[part]), pa.array(offsets[part])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "bin", "offset"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(zlib.decompress(x), "<i4") for x in kept[part]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return pack


def _merged(capacity: int):
    """Pack one group's open sequences as items: where each goes and how far it moves."""

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("bin")
        members = table["bin"].to_numpy()
        into, shift = best_fit(table["used"].to_numpy(), capacity)
        first = np.full(into.max() + 1, members.max())
        np.minimum.at(first, into, members)
        return pa.table({"bin": members, "target": first[into], "shift": shift, "used": table["used"]})

    return merge


def _moves(local: DataFrame, capacity: int) -> DataFrame | None:
    """For each sequence that joins another: the one it ends up in and its offset there."""
    bins = staged(local.groupBy("bin").agg(F.sum("length").alias("used")), "bins")
    moves = None
    fan = FAN_IN
    while True:
        least, groups = bins.agg(F.min("used"), F.max(F.expr("shiftright(bin, 32)"))).first()
        if least is None:
            return moves
        # A sequence that is nearly full or cannot take even the emptiest one is finished.
        waiting = bins.where((F.col("used") < NEARLY_FULL * capacity) & (F.col("used") + F.lit(least) <= capacity))
        placed = staged(
            waiting.groupBy(F.expr(f"shiftright(bin, 32) div {fan}").alias("part"))
            .applyInArrow(_merged(capacity), "bin long, target long, shift long, used long"),
            "merged",
        )
        if moves is None:
            moves = placed.select("bin", "target", "shift")
        else:
            step = placed.select(F.col("bin").alias("target"), F.col("target").alias("next"), F.col("shift").alias("more"))
            moves = staged(
                moves.join(step, "target", "left").select(
                    "bin", F.coalesce("next", "target").alias("target"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
                ),
                "moves",
            )
        if groups < fan:
            return moves
        bins = placed.groupBy(F.col("target").alias("bin")).agg(F.sum("used").alias("used"))
        fan *= FAN_IN


def packed(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: its place in a sequence and, if asked for, its token ids.

    A document is its text's ids and one end id; a null or empty text is the
    end id alone.  Documents over ``capacity`` are cut into full pieces and a
    rest.  Rows with the same or a null doc_id are packed as documents of
    their own.  Sequences have no gaps and start at offset 0.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long"
    local = staged(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _pieces(definition, capacity, end_id, with_ids), schema + (", ids array<int>" if with_ids else "")
        ),
        "pieces",
    )
    moves = _moves(local, capacity)
    if moves is None:
        return local.withColumnRenamed("bin", "sequence_id")
    return local.join(moves, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("target", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from packed pieces: their ids in order, and where each document's piece begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")
    )


def packed_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return packed(docs, vocabulary(VOCABULARY), with_ids=False)
