"""Recognising licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings do not
change what a licence says, so they are normalised away and only a digest of
the rest is compared.  A notice usually stands on a line of its own and a
licence on many, broken anywhere, so at each line that begins like a known text
the runs of lines as long as such texts are hashed, and their digests are joined
with the known ones.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.quality import _let
from farebox.sources.tables import table_path

# Licence id and wording of common notices, and of one short licence in full.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
]


def _full_texts() -> list[tuple[str, str]]:
    """Licence id and full text of common licences, in the forms in which they are usually copied."""
    found = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        forms = {text, text.partition("END OF TERMS AND CONDITIONS")[0], text.partition("APPENDIX: How to apply")[0]}
        if path.stem.startswith("BSD"):
            forms |= {re.sub(r"(?m)^\d\. ", "", x) for x in forms}
            forms |= {x.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR") for x in forms}
        found += [(path.stem, x) for x in sorted(forms)]
    return found


KNOWN_TEXTS = NOTICES + _full_texts()
# A line that names the holder or the licence only.  Lines of running text can begin with the same words.
RUNNING = r"(?:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interests?|disclaimers?|doctrines?|permission|treaty|are|and|or|on|to|in|is|of|the|for|under|any|if|you|as|that|patent|trademark|resulting|ownership)\b"
HEADING = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*(?:copyright\b(?![ \t]+{RUNNING}|[ \t]*(?:[,.;:)/\"]|$))|\(c\)(?![ \t]*{RUNNING})|©|all rights reserved\W*$|"
    r"(?:the )?(?:mit|isc|(?:new |simplified )?bsd(?: [23]-clause)?) licen[cs]e(?: \(\w+\))?\W*$).*$"
)
# Spellings that mean the same, after lower-casing.
EQUIVALENT = [("licence", "license"), ("licenced", "licensed"), ("noncommercial", "non-commercial"), ("&", " and "), (r"\bversion\b|\bv(?=\d)", " ")]
# Places where a licence names its holder, after punctuation is gone, and the usual wording there.
HOLDERS = [
    (r"neither\s+the\s+names?\s+of\s+(?:\S+\s+){1,20}?nor\s+the\s+names\b", "neither the name of the copyright holder nor the names"),
    (r"provided\s+by\s+(?:\S+\s+){1,20}?as\s+is\s+and\s+any\s+express\b", "provided by the copyright holders and contributors as is and any express"),
    (r"in\s+no\s+event\s+shall\s+(?:\S+\s+){1,20}?be\s+liable\s+for\s+any\s+direct\b", "in no event shall the copyright holder or contributors be liable for any direct"),
]


def _plain_lines(text: Column) -> Column:
    """Lower-case words of a text without copyright lines and holders' names, with its line breaks."""
    kept = F.regexp_replace(F.lower(text), HEADING, " ")
    for spelling, usual in EQUIVALENT:
        kept = F.regexp_replace(kept, spelling, usual)
    kept = F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " ")
    for named, usual in HOLDERS:
        kept = F.regexp_replace(kept, named, usual)
    return kept


def _joined(plain_lines: Column) -> Column:
    return F.trim(F.regexp_replace(plain_lines, r"\s+", " "))


def canonical(text: Column) -> Column:
    """Lower-case words of a text without copyright lines, joined by single spaces."""
    return _joined(_plain_lines(text))


def license_digests(known: DataFrame) -> DataFrame:
    """license_id, digest, length and first word of each known text; texts that differ only in form give one row."""
    plain = known.select("license_id", canonical(F.col("text")).alias("plain")).where("plain != ''").distinct()
    return plain.select("license_id", F.sha2("plain", 256).alias("digest"), F.length("plain").alias("n_chars"), _first_word(F.col("plain")).alias("begins"))


def _first_word(line: Column) -> Column:
    return F.substring_index(line, " ", 1)


def _runs(lines: Column, lengths: Column) -> Column:
    """(line, n_chars, digest, whole) of the runs of lines that could be a known text.

    ``lengths`` maps the first word of known texts to their lengths.  Every run
    starts and ends with a line.
    """

    def at(i: Column, possible: Column) -> Column:
        # Every line has a character and a break at least.
        reach = F.floor(F.array_max(possible) / 2).cast("int") + 2

        def hashed(run: Column) -> Column:
            fitting = F.filter(possible, lambda n: (F.length(run) >= n) & F.substring(run, n + 1, F.lit(1)).isin("", "\n"))
            return F.transform(
                fitting,
                lambda n: F.struct(
                    i.alias("line"),
                    n.alias("n_chars"),
                    F.sha2(F.translate(F.substring(run, F.lit(1), n), "\n", " "), 256).alias("digest"),
                    ((i == 0) & (n == F.length(F.array_join(lines, " ")))).alias("whole"),
                ),
            )

        return _let(F.array_join(F.slice(lines, i + 1, reach), "\n"), hashed)

    each = F.transform(lines, lambda x, i: _let(F.element_at(lengths, _first_word(x)), lambda n: F.when(n.isNotNull(), at(i, n))))
    return F.flatten(F.filter(each, lambda x: x.isNotNull()))


def find_licenses(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """One row per document and licence: doc_id, license_id, n_lines and whole_text.

    ``n_lines`` counts the lines, or runs of lines, that are a known text, and
    ``whole_text`` tells whether the document is nothing else.  Where several
    known texts begin at one line, the longest counts.  Documents with null,
    empty or unknown texts give no row; rows with equal doc_id are counted
    together.  ``digests`` is a list of licences, not of documents: its first
    words and lengths are read where the job is planned.
    """
    begins = digests.groupBy("begins").agg(F.collect_set("n_chars").alias("lengths")).collect()
    entries = [F.lit(""), F.array().cast("array<int>")]
    for row in begins:
        entries += [F.lit(row["begins"]), F.array(*map(F.lit, sorted(row["lengths"])))]
    lines = F.filter(F.transform(F.split(_plain_lines(F.col("text")), "\n"), lambda x: F.trim(x)), lambda x: x != "")
    runs = _let(lines, lambda x: _runs(x, F.create_map(*entries)))
    # An outer explode gives the optimizer no filter for which it would normalise every text again.
    units = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.explode_outer(runs).alias("run")).select("doc_id", "text_id", "run.*")
    met = units.join(F.broadcast(digests.select("digest", "license_id")), "digest")
    # Repeated rows find the same texts at the same lines, so they are counted before the longest is chosen.
    places = met.groupBy("doc_id", "text_id", "line", "n_chars", "license_id", "whole").agg(F.count(F.lit(1)).alias("n"))
    longest = places.groupBy("doc_id", "text_id", "line").agg(F.max(F.struct("n_chars", "license_id", "whole", "n")).alias("found"))
    return longest.groupBy("doc_id", "found.license_id").agg(F.sum("found.n").alias("n_lines"), F.max("found.whole").alias("whole_text"))


def document_licenses_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in or forming each document."""
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")), license_digests(known))
