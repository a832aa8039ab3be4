"""Phrases whose words occur together more often than chance, per language.

1. Prefix-free parsing cuts every piece of text between punctuation marks into
   chunks.  A chunk begins and ends where the words themselves trigger a cut,
   so repeated text gives the same chunks wherever it stands, and neighbouring
   chunks overlap by one word less than the longest phrase.
2. Equal chunks become one dictionary entry with its frequency.
3. Phrases are counted inside distinct chunks only, weighted by frequency.
   Each occurrence counts in the one chunk that it starts in, before the overlap.
   A phrase can only be frequent if all shorter phrases in it are, so first
   words, then pairs, then longer phrases are counted by hash, and only where a
   filter of bounded size says that all their words or pairs may be frequent.
4. What passed the filter is counted once more by its words, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.batches import text_slices
from farebox.llm.staging import staged
from farebox.sources.tables import table_path

MARKS = r"[.,;:!?\n-\r]+"
# One window of words in so many triggers a cut.
SPACING = 16
# Bits of the filter of frequent phrases (8 MB); a fuller filter lets more pass and changes no result.
FILTER_BITS = 26
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed over the bytes of all words at once."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].astype(np.uint64)
    ends -= ends[0]
    sizes = np.diff(ends)
    powers = np.cumprod(np.full(max(1, int(sizes.max(initial=0))), MIX))
    text += np.uint64(1)
    text *= powers[np.arange(len(text)) - np.repeat(ends[:-1], sizes)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text)])
    found = sums[ends[1:]] - sums[ends[:-1]]
    return (found ^ (found >> np.uint64(29))) * MIX


def _numbered(words: pa.Array) -> tuple[np.ndarray, int]:
    """For each word its number among the distinct ones, and how many there are."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(encoded.dictionary)


def _longer(shorter: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words from each place on, made from those of the n - 1 words there."""
    size = max(0, len(words) - n + 1)
    return ((shorter[:size] ^ (shorter[:size] >> np.uint64(32))) * MIX) + words[n - 1 : n - 1 + size]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges in a row, and the offsets at which each range begins there."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets


def _joined(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words of each range as one text."""
    at, offsets = _ranges(starts, ends)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.take(pa.array(at))), " ")


def _chunks(overlap: int, spacing: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            text = pc.replace_substring_regex(pc.ascii_lower(batch.column(1)), MARKS, " \n ")
            split = pc.split_pattern(pc.replace_substring(text, "\t", " "), " ")
            words, doc = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            words, doc = words.filter(pa.array(real)), doc[real]
            breaks = pc.equal(words, "\n").to_numpy(zero_copy_only=False)
            piece = np.cumsum(breaks)[~breaks]
            words, doc = words.filter(pa.array(~breaks)), doc[~breaks]
            if not len(words):
                continue
            new = np.concatenate([[True], (piece[1:] != piece[:-1]) | (doc[1:] != doc[:-1])])
            bounds = np.flatnonzero(np.concatenate([new, [True]]))
            piece_end = np.repeat(bounds[1:], np.diff(bounds))
            window = hashes = _hashed(words)
            for n in range(2, overlap + 1):
                window = _longer(window, hashes, n)
            fits = np.arange(len(window)) + overlap <= piece_end[: len(window)]
            new[: len(window)] |= fits & ((window * MIX >> np.uint64(32)) % np.uint64(spacing) == 0)
            starts = np.flatnonzero(new)
            following = np.concatenate([starts[1:], [len(words)]])
            last = following == piece_end[starts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc[starts])), _joined(words, starts, np.where(last, following, following + overlap)), pa.array(following - starts)],
                ["lang", "chunk", "starts"],
            )

    return parse


def chunk_dictionary(docs: DataFrame, longest: int, spacing: int = SPACING) -> DataFrame:
    """Distinct chunks per language with their frequency and the number of places at which phrases start."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string")).where("text is not null")
    parsed = texts.mapInArrow(_chunks(longest - 1, spacing), "lang string, chunk string, starts long")
    return parsed.groupBy("lang", "chunk", "starts").agg(F.count(F.lit(1)).alias("times"))


class _Places:
    """The words of some chunks, and at which places phrases may start."""

    def __init__(self, chunks: pa.Table):
        split = pc.split_pattern(chunks["chunk"].combine_chunks(), " ")
        self.words = pc.list_flatten(split)
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        place, _ = _ranges(np.zeros(len(sizes), np.int64), sizes)
        self.left = sizes[self.row] - place
        self.starts = place < chunks["starts"].to_numpy()[self.row]
        self.times = chunks["times"].to_numpy()[self.row]
        self.hashes = _hashed(self.words)
        self.lang = chunks["lang"].combine_chunks()
        self.seed = _hashed(self.lang)[self.row] * MIX

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each length the hashes of all phrases, language included."""
        found = self.hashes + self.seed
        yield 1, found
        for n in range(2, longest + 1):
            found = _longer(found, self.hashes, n)
            yield n, found

    def complete(self, n: int) -> np.ndarray:
        return self.left[: max(0, len(self.left) - n + 1)] >= n


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[_Places]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= rows:
            yield _Places(pa.Table.from_batches(held))
            held = []
    if sum(len(b) for b in held):
        yield _Places(pa.Table.from_batches(held))


def _may_be_frequent(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _hash_counts(lengths: range, known: np.ndarray):
    """Occurrences of phrases of some lengths by hash, where all their parts one word shorter than the first length may be frequent."""
    part = lengths[0] - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _gathered(batches):
            hopeful = parts = np.ones(len(places.left) + 1, bool)
            for n, hashes in places.phrases(lengths[-1]):
                if n == part:
                    hopeful = parts = _may_be_frequent(known, hashes)
                if n not in lengths or not len(hashes):
                    continue
                hopeful = hopeful[: len(hashes)] & parts[n - part : n - part + len(hashes)]
                chosen = places.starts[: len(hashes)] & places.complete(n) & hopeful
                found, at = np.unique(hashes[chosen], return_inverse=True)
                times = np.bincount(at, places.times[: len(hashes)][chosen], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["hash", "times"])

    return count


def _phrase_counts(longest: int, known: np.ndarray):
    """Occurrences of all phrases that may be frequent, told apart by their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _gathered(batches):
            numbers, distinct = _numbered(places.words)
            langs, _ = _numbered(places.lang)
            for n, hashes in places.phrases(longest):
                at = np.flatnonzero(places.starts[: len(hashes)] & places.complete(n) & _may_be_frequent(known, hashes))
                same = langs[places.row[at]]
                for k in range(n):
                    _, first, same = np.unique(same * distinct + numbers[at + k], return_index=True, return_inverse=True)
                if not len(at):
                    continue
                times = np.bincount(same, places.times[at], len(first)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [places.lang.take(pa.array(places.row[at[first]])), _joined(places.words, at[first], at[first] + n), pa.array(np.full(len(first), n)), pa.array(times)],
                    ["lang", "phrase", "length", "times"],
                )

    return count


def frequent_phrases(chunks: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, phrase, length and a, the exact number of occurrences, of all phrases with at least ``least`` of them."""
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bit = F.expr(f"shiftrightunsigned(hash, {64 - FILTER_BITS})")
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if not lengths:
            break
        counted = chunks.mapInArrow(_hash_counts(lengths, known), "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
        words = counted.where(F.col("times") >= least).groupBy(F.shiftright(bit, 6).alias("at"))
        # At most one row for each 64 bits of the filter reaches the driver.
        found = words.agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63))")).alias("bits")).toArrow()
        known = known.copy()
        known[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    counted = chunks.mapInArrow(_phrase_counts(longest, known), "lang string, phrase string, length long, times long")
    return counted.groupBy("lang", "phrase", "length").agg(F.sum("times").alias("a")).where(F.col("a") >= least)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, covered_percent: int = 100) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``longest`` words, with rank, counts and score.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks; words
    are runs without spaces and tabs.  A phrase occurs at least ``least``
    times.  Cut in two, its score is 1000 * a * n / (l * r), rounded down: a, l
    and r count the phrase and its parts, n all words of the language.  The
    lowest-scoring cut counts, ties to the shortest first part.  A phrase is
    left out if a longer frequent phrase that holds it occurs at least
    ``covered_percent`` percent as often.  Order: score, then a, descending,
    then the phrase by its bytes.

    Null and empty texts have no words; a null language is ``und``.  Repeated
    rows count each time.
    """
    chunks = staged(chunk_dictionary(docs, longest), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    phrases = staged(frequent_phrases(chunks, least, longest), "phrases")

    candidates = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1L, length - 1)"))).select(
        "lang", "phrase", "a", "k",
        F.expr(part.format("1", "int(k)")).alias("first"), F.expr(part.format("int(k) + 1", "int(length - k)")).alias("rest"),
    )
    firsts = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    wide = "cast({} as decimal(38, 0))"
    score = f"({wide.format('a')} * {wide.format('n')} * 1000) div ({wide.format('l')} * {wide.format('r')})"
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(F.broadcast(totals), "lang").withColumn("score", F.expr(score))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase of one word more is never more frequent, so looking one word ahead covers all longer ones.
    ends = candidates.where("length > 2").select(
        "lang", "a", F.explode(F.array(F.expr(part.format("1", "int(length - 1)")), F.expr(part.format("2", "int(length - 1)")))).alias("phrase")
    )
    holding = ends.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(holding, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a"))
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2,000 phrases of each language in a data folder's documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
