"""Hard negatives for training embedding models: near misses with another label.

Vectors are rotated several ways and of each component only the sign is kept,
along with the vector's length and its alignment with what the signs spell.
For an anchor, its products with what the signs spell estimate every inner
product, for many anchors and vectors in one multiplication.  Since what the
code leaves out is orthogonal to it, the Cauchy-Schwarz inequality gives an
interval that surely holds the true value.  Only vectors whose interval can
still matter are scored, in integers, so results are exact.

Vectors are dealt into parts of bounded size.  A task holds one part, packed,
and lets all anchors pass by; no anchor or vector is ever joined to another
as a row of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.staging import staged

# Vectors that a task holds at a time, and anchors that travel in one row.
PART_ROWS = 100_000
ANCHORS_PER_ROW = 64
# Rotations whose signs are kept; one alone leaves intervals too wide to spare anything.
ROTATIONS = 8
# Estimates of a part that are put in order to find the highest ones.
SCOUTS = 2_000


@lru_cache(maxsize=2)
def _rotations(width: int) -> np.ndarray:
    """Random orthogonal matrices side by side, the same on every machine."""
    random = np.random.default_rng(11)
    return np.hstack([np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(ROTATIONS)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; missing components at the end count as 0."""
    rows = np.zeros((len(column), width), np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


CODE = "code binary, length double, code_length double, alignment double"


def _codes(width: int):
    """Each vector's sign bits after rotation, its length, the length of the vector that these spell, and the cosine between both."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["x"], width).astype(float)
            bits = vectors @ _rotations(width) > 0
            spelled = np.where(bits, 1.0, -1.0) @ _rotations(width).T
            length, code_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(spelled, axis=1)
            alignment = (vectors * spelled).sum(axis=1) / np.maximum(length * code_length, 1e-300)
            columns = [pa.array([c.tobytes() for c in np.packbits(bits, axis=1)]), pa.array(length), pa.array(code_length), pa.array(np.clip(alignment, -1, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *CODE.replace(",", "").split()[::2]])

    return encode


def _exact(largest: float) -> type:
    """The type that multiplies fastest among those that keep whole numbers up to this size exact."""
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


class Part:
    """A task's share of the vectors, in order of id, and bounds of their inner products with an anchor."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("id")
        self.width = width
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = _matrix(table["x"].combine_chunks(), width)
        length, code_length, alignment = (table[c].to_numpy() for c in ("length", "code_length", "alignment"))
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(len(self.ids), ROTATIONS * width // 8)
        self.spelled = np.empty((len(self.ids), width), np.float32)
        for i in range(0, len(codes), 10_000):
            signs = np.unpackbits(codes[i : i + 10_000], axis=1) * 2.0 - 1
            self.spelled[i : i + 10_000] = signs @ _rotations(width).T / np.maximum(code_length[i : i + 10_000, None], 1e-300)
        # Scores of longer vectors could leave the range of 32-bit floats.
        kind = np.float32 if length.max(initial=0) < 1e15 else np.float64
        self.rounding = 2e-7 * (width + 16)
        self.along, self.outside, self.slack = (x.astype(kind) for x in (length * alignment, length * np.sqrt(np.maximum(1 - alignment**2, 0)), length * self.rounding))
        self.largest = float(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(_exact(self.largest))

    def cosines(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor, the cosines between it and what every vector's signs spell."""
        anchors = anchors.astype(float)
        return (anchors / np.maximum(np.linalg.norm(anchors, axis=1, keepdims=True), 1)).astype(np.float32) @ self.spelled.T

    def bounds(self, anchor: np.ndarray, cosines: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each vector can have with the anchor."""
        cosines = self.cosines(anchor[None])[0] if cosines is None else cosines
        size = max(float(np.linalg.norm(anchor.astype(float))), 1.0)
        slack = np.sqrt(1 + 3 * self.rounding - cosines * cosines) * self.outside
        slack += self.slack
        slack *= size
        middle = cosines * self.along
        middle *= size
        return middle - slack, middle + slack

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Exact inner products with the vectors at the given places."""
        kind = _exact(self.width * self.largest * float(np.abs(anchor).max(initial=0)))
        return (self.vectors[at].astype(kind, copy=False) @ anchor.astype(kind)).astype(np.int64)


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, highest first, ties by place."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: count - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _contenders(part: Part, anchor: np.ndarray, allowed: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], count: int, ranges: list[tuple[float, float]]):
    """The allowed vectors that can be among the first ``count`` of a range, from a least to a greatest score: places and scores."""
    low, high = bounds[0][allowed], bounds[1][allowed]
    # The best of a few likely vectors that lie in all ranges tell how high the others must at least be able to reach.
    least, most = max(r[0] for r in ranges), min(r[1] for r in ranges)
    estimate = low + high
    estimate[estimate > 2 * most] = -math.inf
    some = estimate[:: max(1, -(-len(estimate) // SCOUTS))]
    likely = np.flatnonzero(estimate >= np.partition(some, -count)[-count]) if len(some) > count else np.arange(len(estimate))
    if len(likely) > 8 * count:
        likely = likely[np.argpartition(estimate[likely], -8 * count)[-8 * count :]]
    reached = part.scores(anchor, allowed[likely])
    reached = reached[(reached >= least) & (reached <= most)]
    needed = np.partition(reached, -count)[-count] if len(reached) >= count else min(r[0] for r in ranges)
    at = allowed[(high >= float(needed)) & (low <= max(r[1] for r in ranges))]
    return at, part.scores(anchor, at)


def _best_of(at: np.ndarray, scores: np.ndarray, count: int, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` of the given places with a score from ``least`` to ``most``, and their scores."""
    fits = (scores >= least) & (scores <= most)
    at, scores = at[fits], scores[fits]
    chosen = _first(scores, count)
    return at[chosen], scores[chosen]


def _best_in(part: Part, anchor: np.ndarray, allowed: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], count: int, least: float, most: float):
    """The first ``count`` allowed vectors with a score from ``least`` to ``most``: places and scores."""
    return _best_of(*_contenders(part, anchor, allowed, bounds, count, [(least, most)]), count, least, most)


def _positives(count: int):
    def find(part: Part, anchor: dict, vector: np.ndarray, bounds) -> Iterator[tuple]:
        allowed = np.flatnonzero((part.labels == anchor["label"]) & (part.ids != anchor["id"]))
        at, scores = _best_in(part, vector, allowed, bounds, count, -math.inf, math.inf)
        for i, score in zip(part.ids[at].tolist(), scores.tolist(), strict=True):
            yield anchor["id"], None, None, i, score

    return find


def _negatives(count: int, percents: tuple[int, int]):
    def find(part: Part, anchor: dict, vector: np.ndarray, bounds) -> Iterator[tuple]:
        ranges = [(-(-percents[0] * p["score"] // 100), percents[1] * p["score"] // 100) for p in anchor["positives"]]
        wanted = [(p, r) for p, r in zip(anchor["positives"], ranges, strict=True) if r[0] <= r[1]]
        if not wanted:
            return
        # The positives of an anchor score alike, so vectors are scored once for all of them.
        found = _contenders(part, vector, np.flatnonzero(part.labels != anchor["label"]), bounds, count, [r for _, r in wanted])
        for positive, (least, most) in wanted:
            at, scores = _best_of(*found, count, least, most)
            for i, score in zip(part.ids[at].tolist(), scores.tolist(), strict=True):
                yield anchor["id"], positive["id"], positive["score"], i, score

    return find


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _search(find: Callable, width: int):
    """Let the anchors of each part pass by the vectors of that part, which come first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, number, held, part = FOUND.replace(" long", "").split(", "), None, [], None
        for batch in batches:
            for row in range(len(batch)):
                if batch["part"][row].as_py() != number:
                    number, held, part = batch["part"][row].as_py(), [], None
                members = batch["members"][row].values
                if batch["anchors"][row].as_py():
                    part = part or Part(pa.Table.from_batches(held), width)
                    vectors = _matrix(members.field("x"), width)
                    asking = pa.table({c: members.field(c) for c in ("id", "label", "positives")}).to_pylist()
                    rows = [
                        r for anchor, vector, cosines in zip(asking, vectors, part.cosines(vectors), strict=True)
                        for r in find(part, anchor, vector, part.bounds(vector, cosines))
                    ]
                    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
                else:
                    held.append(pa.RecordBatch.from_struct_array(members))

    return search


def _compared(vectors: DataFrame, anchors: DataFrame, parts: int, find: Callable, width: int) -> DataFrame:
    """What ``find`` returns for each anchor and part of the vectors."""
    fields = ["id", "label", "x", "code", "length", "code_length", "alignment", "positives"]
    empty = F.lit(None).cast("array<struct<id: long, score: long>>")
    dealt = vectors.withColumn("positives", empty).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    packs = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64))
    held = dealt.groupBy("part", packs.alias("pack")).agg(F.collect_list(F.struct(*fields)).alias("members")).select("part", F.lit(False).alias("anchors"), "members")
    rows = -(-anchors.count() // ANCHORS_PER_ROW) or 1
    passing = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(rows)).alias("pack")).agg(F.collect_list(F.struct(*fields)).alias("members"))
    passing = passing.select(F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), F.lit(True).alias("anchors"), "members")
    ordered = held.union(passing).repartition(parts, "part").sortWithinPartitions("part", "anchors")
    return ordered.mapInArrow(_search(find, width), FOUND)


def hard_negatives(
    vectors: DataFrame,
    anchors: str = "vec_id % 50 = 0",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percents: tuple[int, int] = (50, 95),
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for every anchor.

    ``vectors`` has vec_id, embedding and label.  Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of such vectors,
    higher first, ties by the smaller vec_id.  An anchor's positives are its
    first rows of the same label.  The negatives of an anchor and a positive
    are the first rows of other labels whose score is between ``percents``
    percent of the positive's score.

    Rows without an id or a label, without a vector, or with a null, infinite
    or NaN component take no part.  Of rows with the same vec_id, the one with
    the smallest label and vector counts.  A shorter vector is filled up with
    zeros.  Scores are 64-bit numbers.
    """
    spark = vectors.sparkSession
    whole = "label is not null and vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    number = vectors.where(whole).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as long))").alias("x"),
        F.expr(anchors).alias("anchor"),
    )
    once = number.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")
    longest, count = once.agg(F.max(F.size("x")), F.count(F.lit(1))).first()
    width = 64 * max(1, -(-(longest or 0) // 64))
    coded = staged(once.mapInArrow(_codes(width), f"id long, label long, x array<long>, anchor boolean, {CODE}"), "codes")
    parts = max(spark.sparkContext.defaultParallelism, -(-count // PART_ROWS))
    everyone, asking = coded.drop("anchor"), coded.where("anchor").drop("anchor")

    empty = F.lit(None).cast("array<struct<id: long, score: long>>")
    near = _compared(everyone, asking.withColumn("positives", empty), parts, _positives(positives), width)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    informed = staged(asking.join(chosen, "id"), "anchors")

    found = _compared(everyone, informed, parts, _negatives(negatives, percents), width)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
