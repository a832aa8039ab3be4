"""Quality rules whose cut-offs adapt to each language and source.

Every document gets a few measures (symbols per character, share of repeated
lines, share of words in repeated phrases, share of capitals, mean word
length).  Mergeable quantile sketches of each measure are built per language
and source and merged per language.  A document is rejected when a measure
lies far outside the usual spread of its group, so a source that normally
carries many symbols is not judged by the standards of plain prose.  Cut-offs
are joined to the documents; there is no pass over a group as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.staging import staged
from farebox.sources.tables import table_path

# Separators of words: tab, line feed, vertical tab, form feed, carriage return and space.
WORD_GAP = r"[\x09-\x0D\x20]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Measure:
    """A measure with a cut-off above its group's median.

    The cut-off is the median plus ``spreads`` times the distance from the
    lower quartile to the median, and at least ``margin`` above the median, so
    that a group whose documents are nearly all alike does not reject on
    trifles.  The lower half sets the spread because junk piles up above.
    """

    name: str
    margin: float
    spreads: float = 8.0


MEASURES = (
    Measure("symbol_share", 0.05),
    Measure("capital_share", 0.40),
    Measure("repeated_line_share", 0.50),
    Measure("repeated_word_share", 0.50),
    Measure("mean_word_chars", 6.0),
)


def _let(value: Column, use) -> Column:
    """use(value), with value computed once even where use refers to it inside another lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def repeated_word_count(word_array: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once in the text.

    Each window's hash is rounded down to a multiple of the number of words
    and its position is added, so that sorting plain numbers puts equal windows
    side by side with their positions.  The lengths that the repeated windows
    add, one after the other, are then summed.
    """

    def repeated_starts(hashes: Column) -> Column:
        n = F.greatest(F.size(hashes), F.lit(1)).cast("long")
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))

        def keyed(size: Column) -> Column:
            def key(h: Column, i: Column) -> Column:
                window = F.shiftrightunsigned(F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]), 1)
                return F.coalesce(window - window % size + i, F.lit(0).cast("long"))

            def same(x: Column, y: Column) -> Column:
                return (y - x < size) & (x % size < y % size)

            def repeated(ordered: Column) -> Column:
                twice = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j + 1)) | same(F.get(ordered, j - 1), x))
                return F.sort_array(F.transform(twice, lambda x: x % size))

            return _let(F.sort_array(F.transform(firsts, key)), repeated)

        return _let(n, keyed)

    def covered(starts: Column) -> Column:
        added = F.transform(starts, lambda p, j: F.coalesce(F.least(F.lit(width), F.get(starts, j + 1) - p), F.lit(width)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(F.transform(word_array, lambda w: F.xxhash64(w)), lambda h: _let(repeated_starts(h), covered))


def measured(docs: DataFrame) -> DataFrame:
    """docs plus a struct column ``quality`` with the counts and measures of its text.

    A null or empty text has no words and every measure 0.  Columns of docs
    are kept as they are, whatever their names; an existing ``quality`` column
    is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(w: Column) -> Column:
        lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x09-\x0D\x20]")), lambda x: F.xxhash64(x))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            repeated_word_count(w).cast("long").alias("n_repeat_words"),
        )

    def shares(c: Column) -> Column:
        chars, n, lines = (F.greatest(x, F.lit(1)) for x in (c["word_chars"], c["n_words"], c["lines"]["n"]))
        return F.struct(
            *[c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols")],
            c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            c["n_repeat_words"],
            (c["n_symbols"] / chars).alias("symbol_share"),
            (c["n_capitals"] / chars).alias("capital_share"),
            (c["lines"]["dup"] / lines).alias("repeated_line_share"),
            (c["n_repeat_words"] / n).alias("repeated_word_share"),
            (c["word_chars"] / n).alias("mean_word_chars"),
        )

    return docs.withColumn("quality", _let(words(F.col("text")), lambda w: _let(counts(w), shares)))


def cutoffs(documents: DataFrame, measures: tuple[Measure, ...] = MEASURES, least: int = 200) -> DataFrame:
    """One row per language and source: the highest acceptable value of every measure.

    Sketches are built per (lang, source), in partial aggregation before any
    shuffle, so a source with a third of all rows costs no task more than
    another.  A group's sketch is merged into its language's, which decides for
    sources of under ``least`` documents.  Null language or source is a group.
    """
    groups = documents.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col("quality")[m.name]).alias(m.name) for m in measures]
    )
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(m.name).alias(m.name) for m in measures])

    def cut(m: Measure, side: str) -> Column:
        low, mid = (F.kll_sketch_get_quantile_double(F.col(f"{side}.{m.name}"), F.lit(q)) for q in (0.25, 0.5))
        return mid + F.greatest(F.lit(m.margin), m.spreads * (mid - low))

    joined = groups.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select(
        F.col("s.lang").alias("lang"),
        F.col("s.source").alias("source"),
        F.struct(
            *[F.when(F.col("s.n") >= least, cut(m, "s")).otherwise(cut(m, "l")).alias(m.name) for m in measures]
        ).alias("cutoff"),
    )


def base_failed() -> Column:
    """Too short to judge, or mostly repeated phrases: rejected whatever the group."""
    q = F.col("quality")
    return (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])


def judged(documents: DataFrame, limits: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Measured documents plus ``kept``: false where the base rule or a group's cut-off rejects them."""
    names = documents.columns
    joined = documents.alias("d").join(
        limits.alias("c"), F.col("d.lang").eqNullSafe(F.col("c.lang")) & F.col("d.source").eqNullSafe(F.col("c.source")), "left"
    )
    within = [F.col("d.quality")[m.name] <= F.col("c.cutoff")[m.name] for m in measures]
    passed = within[0]
    for w in within[1:]:
        passed = passed & w
    return joined.select(*[F.col(f"d.`{n}`") for n in names], (~base_failed() & F.coalesce(passed, F.lit(True))).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with the columns of docs.

    The measured documents are staged, so texts are measured once.  So are the
    cut-offs: their size is then known when the join is planned, and no text is
    shuffled for a small table.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text", "lang", "source")
    ready = staged(measured(whole).drop("text"), "quality")
    return judged(ready, staged(cutoffs(ready), "cutoffs")).where("kept").select("document.*")


def document_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, the base rule's verdict and the final one."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", "source")
    ready = staged(measured(docs).drop("text"), "quality")
    return judged(ready, staged(cutoffs(ready), "cutoffs")).select(
        "doc_id",
        *[F.col("quality")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"),
        "kept",
        *[F.col("quality")[m.name].alias(m.name) for m in MEASURES],
    )
