"""Near-duplicate documents by circulant MinHash and exact comparison.

1. Every text becomes its set of hashed word shingles and a MinHash signature.
   One permutation scatters the shingles; a second, shifted circularly by k,
   gives coordinate k, so two permutations serve all coordinates and a
   shingle's values are one contiguous slice of a table.
2. Texts with equal sets are one class from here on, however many copies exist.
3. Classes that share a band of coordinates are joined through the smallest id
   of the band, never pair by pair, into clusters of possible duplicates.
4. Inside a cluster, cut into blocks of bounded size, full sets are compared
   and only links that connect something new are returned.  What lies outside
   the largest group of a cluster of several blocks is then compared with all
   of its blocks, so no link between blocks is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.staging import staged
from farebox.sources.tables import table_path

UNIVERSE_BITS = 22
# Rows of the cluster table, 16 bytes each, up to which it is sent to every executor.
BROADCAST_ROWS = 2_000_000
# Parts into which the copies of one text are dealt when their component is looked up.
COPY_PARTS = 4096


@dataclass(frozen=True)
class Likeness:
    """What counts as alike: shingle width in words and the least Jaccard similarity in percent."""

    width: int = 5
    percent: int = 80
    bands: int = 32
    block_shingles: int = 1_000_000

    @property
    def rows(self) -> int:
        """Coordinates per band: as many as still miss a pair at the threshold less than once in 100,000 times."""
        needed = 1 - 1e-5 ** (1 / self.bands)
        return max(1, int(np.log(needed) / np.log(self.percent / 100)))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted.

    Words are runs without ASCII white space, with A-Z lowered.  A text with
    fewer words than ``width`` is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    return np.unique((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))


@lru_cache(maxsize=2)
def _shifted(coordinates: int) -> np.ndarray:
    """Row i holds the second permutation's values at i, i + 1, ... around the circle."""
    values = np.random.default_rng(7).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate([values, values[:coordinates]]), coordinates)


def signature(hashed: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value over all shingles for each circular shift."""
    at = (hashed >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    lowest = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(at), 2048):
        np.minimum(lowest, _shifted(coordinates)[at[i : i + 2048]].min(axis=0), out=lowest)
    return lowest


def _described(like: Likeness):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), like.width)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                rows = signature(found, like.bands * like.rows).reshape(like.bands, like.rows)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), b) >> 1 for b, r in enumerate(rows)] if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return describe


def linked(ids: list[int], sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the groups of alike sets, each pair with an asking member compared in full."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, terms = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    marked, parent, found = np.zeros(len(terms), np.int32), list(range(len(order))), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in np.flatnonzero(asks[order]):
        # Pairs of two asking members are compared once; sets of too different a size cannot be alike.
        low = int(np.searchsorted(sizes, -(-sizes[i] * percent // 100)))
        high = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        own = terms[starts[i] : starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[terms[starts[low] : starts[high]]], starts[low:high] - starts[low])
        marked[own] = 0
        for j in low + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[low:high] - common)):
            a, b = root(i), root(int(j))
            if a != b:
                parent[a] = b
                found.append((ids[order[i]], ids[order[j]]))
    return found


def _links(like: Likeness):
    def link(group: pa.Table) -> pa.Table:
        ids = group["id"].to_pylist()
        sets = [shingles(t.as_py(), like.width) for t in group["text"]]
        found = linked(ids, sets, group["asks"].to_numpy(), like.percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return link


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """members plus their texts; only a members table of known size is sent to all executors."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    few = members.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return texts.join(F.broadcast(members) if few else members, "id")


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id linked to it directly or through others.

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a doc_id count as one document.  A row without a doc_id
    joins the component of its exact copies and has none otherwise.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = staged(
        docs.mapInArrow(_described(like), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures"
    )
    described = described.withColumn("part", F.expr(f"pmod(xxhash64(doc_id), {COPY_PARTS})"))
    parts = described.where("digest is not null").groupBy("digest", "part").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    classes = parts.groupBy("digest").agg(F.min("first").alias("id"), F.sum("n").alias("n"))
    firsts = described.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = banded.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = components(met)

    sized = clusters.select("id", F.col("component").alias("cluster")).union(clusters.select("component", "component").distinct())
    sized = sized.join(described.select(F.col("doc_id").alias("id"), "n_shingles").distinct(), "id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / like.block_shingles).alias("blocks"))
    members = staged(
        sized.join(blocks, "cluster").select("id", "cluster", "n_shingles", "blocks", F.expr("pmod(xxhash64(id), blocks)").alias("block")), "members"
    )
    texts = _with_texts(members.drop("n_shingles"), docs)
    schema = "a long, b long"
    links = staged(texts.withColumn("asks", F.lit(True)).groupBy("cluster", "block").applyInArrow(_links(like), schema), "within")
    if not members.where("blocks > 1").isEmpty():
        links = links.union(_between_blocks(members.where("blocks > 1"), links, docs, like))
    # A class finds its component once and hands it to each part that has copies, so no task gets all copies of a text.
    named = classes.join(components(links), "id", "left").where("n > 1 or component is not null")
    named = parts.select("digest", "part").join(named.select("digest", F.coalesce("component", "id").alias("component")), "digest")
    placed = described.select("doc_id", "n_shingles", "digest", "part").join(named, ["digest", "part"], "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _between_blocks(members: DataFrame, links: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """Links between the blocks of large clusters: all but a cluster's largest group ask every block."""
    grouped = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = grouped.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    asking = grouped.join(largest, "cluster").where("component != largest")
    share = asking.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / like.block_shingles).alias("parts"))
    asking = asking.join(share, "cluster").withColumn("part", F.expr("pmod(xxhash64(id, 1), parts)"))
    keys = ["id", "cluster", "block", "part", "asks"]
    to_all = asking.withColumn("target", F.explode(F.expr("sequence(0, int(blocks) - 1)"))).select(
        "id", "cluster", F.col("target").cast("long").alias("block"), "part", F.lit(True).alias("asks")
    )
    asked = members.join(share, "cluster").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumn("asks", F.lit(False))
    everyone = asked.select(*keys).union(to_all).groupBy("cluster", "block", "part", "id").agg(F.max("asks").alias("asks"))
    return _with_texts(everyone, docs).groupBy("cluster", "block", "part").applyInArrow(_links(like), "a long, b long")


def without_near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """docs with one document of each group of near duplicates, the one with the smallest doc_id.

    The ids to drop are staged, so that their size is known when the join is
    planned and a short list spares the texts a shuffle.
    """
    extra = staged(near_duplicates(docs, like).where("doc_id != component_id").select("doc_id").distinct(), "extra")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles, with the one to keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = near_duplicates(docs, Likeness(width=3, percent=85))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
