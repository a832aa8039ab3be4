"""Secrets in texts, linking the parts of a credential that are only telling together.

Clear cases are found by pattern alone: a value assigned to a password-like
name, a cloud access key id, a long hexadecimal key.  Weak parts (a login name,
a random-looking string, an address with a service behind it) are common in
harmless text.  They are joined by the stretch of text they lie in and reported
only when the part they need is close by: a random-looking string needs a login
or an address, a login needs a secret.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.staging import staged
from farebox.sources.tables import table_path

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
LOGIN = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(
    r"""\b(?:(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?:host|endpoint|server)\x20*[:=]\x20*["']?[\w.:-]{4,})""",
    re.IGNORECASE | re.ASCII,
)
# Upper case, lower case and a digit in one unbroken run.
RANDOM_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "key", "login")
# Characters between the parts of one credential at most.
SCOPE = 400
SPAN = "struct<start: long, rank: int, end: long>"


def clear_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of kind, end) of the secrets that need no other part, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    return sorted(spans)


def weak_parts(text: str, clear: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, rank, end) of parts that need another: 3 a random-looking string, 4 a login, 5 an address."""
    parts, at, reached = [], 0, 0
    # Both are in order, so one pass over each tells which runs meet a clear secret.
    for m in RANDOM_RUN.finditer(text):
        while at < len(clear) and clear[at][0] < m.end():
            reached = max(reached, clear[at][2])
            at += 1
        if reached <= m.start():
            parts.append((m.start(), 3, m.end()))
    parts += [(m.start(), 4, m.end()) for m in LOGIN.finditer(text)]
    return sorted(parts + [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)])


def named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[rank]}:{start}:{end}" for start, rank, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())]))
    for batch in batches:
        clear, weak, digests = [], [], []
        for text in batch.column(2):
            text = text.as_py() or ""
            spans = clear_spans(text)
            parts = weak_parts(text, spans)
            clear.append([dict(zip(("start", "rank", "end"), s, strict=True)) for s in spans])
            weak.append([dict(zip(("start", "rank", "end"), s, strict=True)) for s in parts])
            digests.append(hashlib.sha256(named(spans).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(clear, kind), pa.array(weak, kind), pa.array(digests)],
            ["doc_id", "text_hash", "clear", "weak", "clear_sha256"],
        )


def _linked(found: DataFrame) -> DataFrame:
    """The weak parts of each text that have the part they need within SCOPE characters.

    Parts are summed up per text, role and each cell of SCOPE characters that
    they cover by their first start and last end.  A candidate is joined to the
    cells around it, so the join stays in proportion to the parts and their
    lengths, however many one text holds.
    """
    key = ["doc_id", "text_hash"]
    parts = found.where("size(weak) > 0").select(*key, F.explode(F.concat("clear", "weak")).alias("part")).select(*key, "part.*")
    role = F.when(F.col("rank").isin(1, 4), "login").when(F.col("rank") == 5, "address").otherwise("secret")
    covered = F.explode(F.expr(f"sequence(start div {SCOPE}, end div {SCOPE})"))
    cells = parts.select(*key, role.alias("role"), "start", "end", covered.alias("cell")).groupBy(*key, "role", "cell").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    around = F.explode(F.expr(f"sequence(start div {SCOPE} - 1, end div {SCOPE} + 1)"))
    asking = parts.where(F.col("rank").isin(3, 4)).select(*key, "start", "rank", "end", around.alias("cell"))
    a, c = asking.alias("a"), cells.alias("c")
    near = a.join(
        c,
        F.col("a.doc_id").eqNullSafe(F.col("c.doc_id"))
        & (F.col("a.text_hash") == F.col("c.text_hash"))
        & (F.col("a.cell") == F.col("c.cell"))
        & (F.col("c.first") <= F.col("a.end") + SCOPE)
        & (F.col("c.last") >= F.col("a.start") - SCOPE)
        & F.when(F.col("a.rank") == 4, F.col("c.role") == "secret").otherwise(F.col("c.role") != "secret"),
        "left_semi",
    )
    return near.groupBy(*key).agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, clear, clear_sha256 and spans, the clear and linked ones in order.

    Starts and ends count characters; ends are exclusive.  A null or empty text
    has no spans.  Rows with equal doc_id and text get equal results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    found = staged(
        docs.mapInArrow(_scan, f"doc_id long, text_hash long, clear array<{SPAN}>, weak array<{SPAN}>, clear_sha256 string"), "secrets"
    )
    f, n = found.alias("f"), _linked(found).alias("n")
    joined = f.join(n, F.col("f.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("f.text_hash") == F.col("n.text_hash")), "left")
    spans = F.when(F.col("linked").isNull(), F.col("clear")).otherwise(F.array_sort(F.concat("clear", "linked")))
    return joined.select("f.doc_id", "f.text_hash", "clear", "clear_sha256", spans.alias("spans"))


def blanked(text: str, spans: list[dict], mark: str) -> str:
    """text with every stretch covered by spans, given in order, replaced by mark."""
    pieces, at = [], 0
    for span in spans:
        if span["start"] >= at:
            pieces += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*pieces, text[at:]])


def without_secrets(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """docs with every secret in ``text`` replaced by mark and ``n_chars``, if there, counted anew.

    The spans are staged, so that their size is known when the join is planned
    and a short list spares the texts a shuffle.  Only texts that hold a secret
    are sent to Python.
    """

    @F.arrow_udf("string")
    def blank(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans, strict=True)
        return pa.array([blanked(t.as_py(), s.as_py(), mark) if t.is_valid else None for t, s in rows], pa.string())

    hits = staged(secret_spans(docs).where("size(spans) > 0").select("doc_id", "text_hash", "spans").distinct(), "spans").alias("h")
    d = docs.alias("d")
    joined = d.join(hits, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h.text_hash")), "left")
    text = F.coalesce(blank(F.when(F.col("h.spans").isNotNull(), F.col("d.text")), F.col("h.spans")), F.col("d.text"))
    new = {"text": text, "n_chars": F.when(F.col("h.spans").isNull(), F.col("d.n_chars")).otherwise(F.length(text)) if "n_chars" in docs.columns else None}
    return joined.select(*[new[c].alias(c) if c in new else F.col(f"d.`{c}`") for c in docs.columns])


def document_secrets_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of clear secrets by kind, their digest, and all spans as text."""
    found = secret_spans(spark.read.parquet(table_path(data_dir, "documents")))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    shown = F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"]))

    def count(rank: int) -> Column:
        return F.size(F.filter("clear", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.col("clear_sha256").alias("base_sha256"), F.array_join(shown, ",").alias("spans"),
    )
