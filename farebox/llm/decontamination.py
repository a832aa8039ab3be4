"""Finding benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders.  Windows of the resulting
templates are joined by hash.  Where a document and a benchmark item share
windows, the item is laid over the document at every place that these suggest
and compared word by word.  Words inserted or left out shift what follows, so
stretches found at neighbouring places count together.

Most words of a copy are those of the item, whatever was changed in it.  Where
fewer are, most placeholders must be filled consistently: the same
original value by the same new one, and different ones by different ones.
An item of few words fits too much as a template and is looked up word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.html_text import STOP_WORDS
from farebox.llm.staging import staged
from farebox.sources.tables import table_path

WINDOW = 8
LEAST_SHARE = 0.6
# Share of an item's words that a copy has unchanged.
COPIED = 0.8
# Shorter items than this are only found where they are a document's whole text.
LEAST_WORDS = 4
BROADCAST_ROWS = 2_000_000
# Private-use characters stand for a number, a unit after a number, and a name.
NUMBER, UNIT, NAME = "\uE000", "\uE001", "\uE002"
UNITS = "mm|cm|m|km|inches|feet|miles|mg|g|kg|tons?|ml|l|litres?|s|sec|min|minutes?|h|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?"
# Words that are no names although they often begin a sentence.
OPENERS = STOP_WORDS | set("after before each how if one she then there we what when where who why wenn wer wie wo combien comment quand quel quelle si cuando cuántos qué".split())
# A capitalised word, wherever it stands, so that a question reads the same in any surroundings.
CAPITALISED = rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{Ll}})(?!(?iu:{'|'.join(sorted(OPENERS))})(?!\p{{L}}))\p{{L}}+"
VALUE = r"\p{N}+(?:[.,]\p{N}+)*|\p{L}+"


def template(text: Column) -> Column:
    """The words of a text, lower case, with placeholders for numbers, units and names."""
    named = F.regexp_replace(text, CAPITALISED, NAME)
    counted = F.regexp_replace(named, r"\p{N}+(?:[.,]\p{N}+)*", f" {NUMBER} ")
    measured = F.regexp_replace(counted, rf"(?<={NUMBER} {{1,3}})(?i:{UNITS})(?!\p{{L}})", UNIT)
    return F.regexp_extract_all(F.lower(measured), F.lit(rf"[{NUMBER}-{NAME}]|\p{{L}}+"), F.lit(0))


def _let(value: Column, use) -> Column:
    """use(value), with value computed once even where use refers to it inside another lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column) -> Column:
    """(hash, at, n_words) of every window, n_words being the length of the text; a text shorter than a window has none."""

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        window = lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at"), F.size(w).alias("n_words"))
        return F.when(F.size(w) >= WINDOW, F.transform(starts, window))

    return _let(F.transform(words, lambda x: F.xxhash64(x)), hashed)


def _uncovered(stretches: Column) -> Column:
    """The stretches that reach beyond each of those before them; in a text that repeats itself these are few."""

    def add(kept: Column, x: Column) -> Column:
        covered = F.exists(kept, lambda s: (s["first"] <= x["first"]) & (x["last"] <= s["last"]))
        return F.when(covered, kept).otherwise(F.concat(kept, F.array(x)))

    return F.aggregate(stretches, F.slice(stretches, 1, 1), add)


def _places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where items may lie in documents: doc_id, item_id, position, n and near.

    ``n`` windows agree when the item begins at document word ``position``.
    ``near`` lists the stretches of agreeing windows, longest first, of all
    positions up to half an item's length away, this one included.  Those that
    lie within a longer one are left out.
    """
    known = items.select("item_id", F.explode(_windows(template(F.col("item")))).alias("w"))
    known = known.select("item_id", "w.hash", F.col("w.at").alias("item_at"), F.col("w.n_words").alias("n_item"))
    small = known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    seen = docs.select("doc_id", F.explode(_windows(template(F.col("text")))).alias("w")).select("doc_id", "w.hash", "w.at")
    hits = seen.join(F.broadcast(known) if small else known, "hash")
    placed = hits.groupBy("doc_id", "item_id", "n_item", (F.col("at") - F.col("item_at")).alias("position")).agg(
        F.count(F.lit(1)).alias("n"), F.min("item_at").alias("first"), (F.max("item_at") + WINDOW).alias("last")
    )
    # In thousandths of the item's length.
    around = Window.partitionBy("doc_id", "item_id", "n_item").orderBy(F.expr("position * 1000L div n_item")).rangeBetween(-500, 500)
    near = F.sort_array(F.collect_list(F.struct("n", "position", "first", "last")).over(around), asc=False)
    return placed.select("doc_id", "item_id", "position", "n", _uncovered(near).alias("near"))


def _compared(position: Column, near: Column, item: Column, doc: Column, begins: Column) -> Column:
    """Old and new value of every item word that the document has too, with the word itself.

    ``doc`` holds the document's words from number ``begins`` on.

    An item word is looked for where the longest stretch around it puts it, and
    outside all stretches where position does.  A document word counts once,
    also where two stretches meet in it.
    """

    def pair(x: Column, j: Column) -> Column:
        stretch = F.get(F.filter(near, lambda s: (s["first"] <= j) & (j < s["last"])), F.lit(0))
        at = F.coalesce(stretch["position"], position) + j
        found = lambda y: F.struct(at.alias("at"), x["word"].alias("word"), x["value"].alias("old"), y["value"].alias("new"))
        return _let(F.when(at >= begins, F.get(doc, at - begins)), lambda y: F.when(x["word"] == y["word"], found(y)))

    def once(found: Column) -> Column:
        return F.filter(found, lambda x, i: F.array_position(found["at"], x["at"]) == i + 1)

    return _let(F.filter(F.transform(item, pair), lambda x: x.isNotNull()), once)


def _read(text: Column) -> Column:
    """(word, value) of every word: its template and, in lower case, what stands there."""
    both = F.arrays_zip(template(text).alias("word"), F.regexp_extract_all(F.lower(text), F.lit(VALUE), F.lit(0)).alias("value"))
    return F.transform(both, lambda x: F.struct(x["word"].alias("word"), x["value"].alias("value")))


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, position and share of items with fewer words than a window, found word for word."""
    values = lambda text: F.transform(F.regexp_extract_all(F.lower(text), F.lit(VALUE), F.lit(0)), lambda x: F.xxhash64(x))
    short = items.select("item_id", values(F.col("item")).alias("words")).where(F.size("words").between(1, WINDOW - 1))
    lengths = [r[0] for r in short.select(F.size("words")).distinct().collect()]
    known = short.select("item_id", F.size("words").alias("n_item"), F.xxhash64("words").alias("hash"))

    def runs(words: Column) -> Column:
        def of(n: int) -> Column:
            starts = F.sequence(F.lit(0), F.size(words) - n)
            run = lambda i: F.struct(F.xxhash64(F.slice(words, i + 1, F.lit(n))).alias("hash"), i.alias("position"), F.lit(n).alias("n_item"))
            return F.when((F.size(words) == n) if n < LEAST_WORDS else (F.size(words) >= n), F.transform(starts, run))

        return F.flatten(F.array_compact(F.array(*[of(n) for n in lengths])))

    if not lengths:
        return short.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.lit(0).alias("position"), F.lit(1.0).alias("share")).limit(0)
    found = docs.select("doc_id", F.explode(_let(values(F.col("text")), runs)).alias("run")).select("doc_id", "run.*")
    small = known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    hits = found.join(F.broadcast(known) if small else known, ["hash", "n_item"])
    return hits.groupBy("doc_id", "item_id").agg(F.min("position").alias("position")).withColumn("share", F.lit(1.0))


def leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, position, share.

    ``position`` is the document word where the item begins, judged by its
    longest stretch (negative if its beginning is missing), and ``share`` the
    part of the item's template found around there.  Null or empty texts match
    nothing; rows without a doc_id or item_id cannot be named and are left out.
    Repeated rows count once.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id is not null").select("item_id", F.col("text").cast("string").alias("item")).distinct()
    places = staged(_places(docs, items), "places")

    # Texts are read once, however many places they have, and each place takes only the words around it along.
    ids = staged(places.select("doc_id").distinct(), "hits")
    texts = staged(docs.join(ids, "doc_id", "left_semi").select("doc_id", _read(F.col("text")).alias("doc")), "read")
    asked = staged(items.select("item_id", _read(F.col("item")).alias("item")), "items")
    n_item = F.size("item")
    begins = F.greatest(F.lit(0), F.col("position") - n_item).alias("begins")
    laid = places.join(asked, "item_id").withColumn("begins", begins).join(texts, "doc_id")
    around = F.slice("doc", F.col("begins") + 1, 3 * n_item)
    same = _let(around, lambda doc: _compared(F.col("position"), F.col("near"), F.col("item"), doc, F.col("begins")))
    # Written, since several measures are read from each comparison, which is the costly part.
    compared = staged(laid.select("doc_id", "item_id", "position", "n", n_item.alias("n_item"), same.alias("same")), "compared")

    def consistent(slots: Column) -> Column:
        """Whether most originals have one new value, and no more than half of the new ones stand for several."""
        old, new = (F.size(F.array_distinct(slots[k])) for k in ("old", "new"))
        return (3 * old >= 2 * F.size(slots)) & (2 * new >= F.size(slots))

    filled = F.filter("same", lambda x: x["word"].isin(NUMBER, UNIT, NAME))
    slots = F.array_distinct(F.transform(filled, lambda x: F.struct(x["old"].alias("old"), x["new"].alias("new"))))
    copied = F.size(F.filter("same", lambda x: x["old"] == x["new"])) / F.col("n_item") >= COPIED
    share = F.size("same") / F.col("n_item")
    found = compared.select("doc_id", "item_id", "position", "n", share.alias("share"), (copied | _let(slots, consistent)).alias("leaked"))
    best = F.max(F.struct("share", "n", "position")).alias("best")
    found = found.where((F.col("share") >= least_share) & F.col("leaked")).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.position", "best.share")
    return found.union(_short_items(docs, items).join(found, ["doc_id", "item_id"], "left_anti"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    The ids found are staged, so that their size is known when the join is
    planned and a short list spares the texts a shuffle.
    """
    found = staged(leaks(docs, benchmark).select("doc_id").distinct(), "leaking")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the share found."""
    return leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
