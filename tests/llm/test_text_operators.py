"""Text operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import textwrap
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm import chat, decontamination, html_text, licenses, near_duplicates, packing, quality, secrets, subwords, token_store
from farebox.llm.near_duplicates import Likeness
from farebox.llm.subwords import Encoder, encoder, vocabulary
from farebox.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, quality string"
PROSE = " ".join(f"word{i} and thing{i}" for i in range(60))
# Made-up texts, one with an invented credential.
ROWS = [
    (1, PROSE, "en", "a", 1, "x"),
    (2, PROSE + " end", "en", "a", 1, "x"),
    (3, None, None, None, None, None),
    (4, "", "en", "a", 0, "x"),
    (5, "tiny", "en", "b", 4, "x"),
    (5, "tiny", "en", "b", 4, "x"),
    (None, PROSE.upper(), "en", "b", 4, "x"),
    (7, "long " * 9000, "en", "a", 1, None),
    (8, 'see password = "hunter2hunter2" there', "en", "a", 1, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_and_odd_rows(docs, nothing):
    ready = quality.measured(docs)
    rows = quality.judged(ready, quality.cutoffs(ready)).collect()
    assert len(rows) == len(ROWS)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[7]["quality"]["n_repeat_words"] == by_id[7]["quality"]["n_words"] == 9000
    assert by_id[1]["kept"] and not by_id[7]["kept"] and not by_id[3]["kept"]
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(nothing).count() == 0


def test_a_clean_source_with_many_symbols_is_kept(spark):
    table = " ".join(f"cell{i} | {i}" for i in range(60))
    rows = [(i, PROSE + f" {i}", "en", "prose") for i in range(900)] + [(1000 + i, table + f" {i}", "en", "tables") for i in range(250)]
    rows += [(2000, table, "en", "prose"), (2001, table, "en", "small")]
    found = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in found.collect()} == {r[0] for r in rows[:-2]}


def test_near_duplicates_equal_all_pairs(spark, nothing):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for _ in range(40):
        words = list(base)
        for at in rng.integers(0, 80, rng.integers(0, 6)):
            words[at] = f"x{rng.integers(0, 9)}"
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, texts[0], None, "", "a b", "a b"]))
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").split()) else set() for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1_000_000, 500):
        found = near_duplicates.near_duplicates(table, Likeness(3, 85, block_shingles=block)).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert near_duplicates.without_near_duplicates(nothing).count() == 0


def found_in(spark, items: list[str], texts: list[str]) -> dict[int, tuple]:
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: (r["position"], r["share"]) for r in decontamination.leaks(table, bench).collect()}


def test_leaks_with_other_numbers_but_not_with_mixed_ones(spark, docs):
    # A made-up question; in the last text its numbers follow no pattern.
    question = "take 3 from 7 and 3 from 9 and then add 3 to 7 or take 9 from 3"
    mixed = "take 1 from 2 and 4 from 5 and then add 6 to 8 or take 10 from 11"
    texts = [question, question.replace("3", "8").replace("7", "5"), question.replace("7", "3"), question[:-1] + "5", "nothing of the kind", mixed]
    assert set(found_in(spark, [question, None], [f"before it. {t} after it" for t in texts])) == {0, 1, 2, 3}
    assert decontamination.without_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).count() == len(ROWS)


def test_leaks_with_other_names_are_found_at_any_place(spark):
    # Made-up questions; in the last but one a name is mixed up, in the last two numbers have become equal.
    question = "Tom has 5 apples. Tom gives 2 to Ann. How many apples does Tom have?"
    other = "Ben has 8 apples. Ben gives 3 to Eva. How many apples does Ben have?"
    texts = ["so " * n + other for n in range(4)] + [other.replace("does Ben", "does Eva"), other.replace("8", "3")]
    assert found_in(spark, [question], texts) == {n: (n if n < 4 else 0, 1.0) for n in range(6)}


def test_leaks_with_words_inserted_or_left_out(spark):
    # A made-up question.
    start, end = "a slow train leaves the old station at 9 and goes to", "where 40 people get on before it turns back to the coast"
    texts = [f"{start} Paris {end}", f"{start} the very big city of New York {end}", f"{start} and {end}", start, end[:30]]
    assert set(found_in(spark, [f"{start} New York {end}"], texts)) == {0, 1, 2}


def test_short_items_are_found_word_for_word(spark):
    texts = ["We ask: what is THE capital of France, now?", "What is the capital of Spain?", "yes", "yes, of course", None, "", "capital of France"]
    assert found_in(spark, ["What is the capital of France?", "Yes.", "", None], texts) == {0: (2, 1.0), 2: (0, 1.0)}


def test_secrets_need_their_other_part(spark, docs):
    # Invented credentials.
    key = "Ab3dEf6hIj9lMn2pQr5t"
    rows = [(1, f"user = bob99 key {key}"), (2, f"key {key}"), (3, f"user = bob99 {'x ' * 400} key {key}"), (4, None)]
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 2, 2: 0, 3: 0, 4: 0}
    cleaned = {r["doc_id"]: r["text"] for r in secrets.without_secrets(docs).collect()}
    assert cleaned[8] == 'see [removed]" there' and cleaned[1] == PROSE and len(cleaned) == 8


def test_a_secret_beside_the_end_of_a_long_address(spark):
    # Invented addresses and key.
    key = "Ab3dEf6hIj9lMn2pQr5t"
    rows = [(n, f"{'x ' * n}https://files.example/?{'part=1&' * 150} key {key}") for n in range(0, 400, 50)]
    rows += [(1000, f"https://files.example/?{'part=1&' * 150} {'x ' * 400} key {key}")]
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {n: int(n < 1000) for n, _ in rows}


def test_a_long_text_full_of_keys_is_scanned_and_cleaned(spark):
    # Invented keys, some inside an assignment.
    keys = " ".join(f"k{i} Ab3dEf6hIj9lMn2p{i:06d} é token=Zy8xWv5uTs2r{i:06d}Qp" for i in range(40_000))
    clear = secrets.clear_spans(keys)
    weak = secrets.weak_parts(keys, clear)
    assert len(clear) == 40_000 == len([w for w in weak if w[1] == 3])
    assert not {w[0] for w in weak} & {c[0] for c in clear}
    cleaned = secrets.without_secrets(spark.createDataFrame([(1, keys)], "doc_id long, text string")).first()["text"]
    assert cleaned.count("[removed]") == 40_000 and "Zy8x" not in cleaned and cleaned.endswith("é [removed]")


def test_packing_is_gapless_and_tight(docs, nothing):
    definition = vocabulary(packing.VOCABULARY)
    rows = packing.packed(docs.repartition(6), definition, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 1
    assert rows["length"].sum() == sum(len(Encoder(definition).encode(r[1])) // 4 + 1 for r in ROWS)
    assert packing.packed(nothing, definition).count() == 0


def test_token_store_round_trip(spark, docs):
    definition = vocabulary(token_store.VOCABULARY)
    store = token_store.write_tokens(docs, definition, new_work_dir(spark, "store"))
    rows = token_store.read_tokens(docs.select("doc_id").union(spark.range(900, 905).toDF("doc_id")), store).collect()
    encode = Encoder(definition).encode
    assert sorted(r["ids_crc32"] for r in rows) == sorted(zlib.crc32(encode(r[1]) + bytes(4)) for r in ROWS)


def test_encoder_equals_the_library():
    odd = ["a  b", "a \n b\n\nc", " lead", "trail ", "it's I'LL", "Σας ΟΔΟΣ", "e\u0301 x", "\x1cq", "a\r\nb", "<|endoftext|> hi", "x<|StartOfText|>y <|startoftext|>", "12a, b."]
    for name in (packing.VOCABULARY, token_store.VOCABULARY):
        library = Tokenizer.from_str(vocabulary(name))
        for plain in (False, True):
            tool, library.encode_special_tokens = Encoder(vocabulary(name), plain), plain
            for text in odd:
                assert np.frombuffer(tool.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_that_keep_coming_are_encoded_once(monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED", 10)
    asked = []
    known = subwords.Remembered(lambda piece: asked.append(piece) or piece.encode())
    for i in range(40):
        assert known["often"] == b"often" and known[f"rare {i}"] == f"rare {i}".encode()
    assert asked.count("often") == 1 and len(known) + len(known.older) <= 10


def test_a_task_leaves_nothing_remembered():
    with encoder(vocabulary(packing.VOCABULARY)) as tool:
        assert tool.encode("some words") and tool.first
    assert not tool.first and not tool.later


def test_main_text_keeps_the_article_only():
    story = "This is the story of a man and the sea that he was in for a long time."
    page = f"<nav><a href=x>Home</a></nav><div class='cookie-notice'>We use it.</div><article><h1>Title</h1><p>{story}<p>Short&amp;sweet.</article><div id=comments>{story}</div>"
    assert html_text.main_text(page) == f"Title\n{story}\nShort&sweet."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_main_text_without_telling_tags_or_with_misleading_ones():
    story = "This is the story of a man and the sea that he was in for a long time, and of the fish that he had with him."
    links = "".join(f"<li><a href=x>Another story {i}</a></li>" for i in range(5))
    advert = "<div><a href=x>Buy the best of all shoes for you and your family in our shop today</a></div>"
    teaser = "<article><h2><a href=x>Other</a></h2><p>It is the one that you have to read.</p></article>"
    assert html_text.main_text(f"<ul>{links}</ul><div><h1>Title</h1><p>{story}</p></div><footer>{story}</footer>").split("\n")[-1] == story
    assert html_text.main_text(f"{teaser * 3}<div><p>{story}</p><p>{story}</p></div>{teaser}") == f"{story}\n{story}"
    assert html_text.main_text(f"<main><h1><a href=x>Title</a></h1><p>{story}</p>{advert}<p>{story}</p><ul>{links}</ul></main>") == f"Title\n{story}\n{story}"
    for name in ("has-sidebar", "widget"):
        assert html_text.main_text(f"<nav>{links}</nav><div class='{name}'><article><p>{story}</p></article></div>") == story
    assert html_text.main_text(f"<p>{story[:60]}</p><div class='widget'><main><p>{story}</p><p>{story}</p></main></div>") == f"{story}\n{story}"


def test_titles_stay_whatever_stands_below_them():
    story = "This is the story of a man and the sea that he was in for a long time."
    contents = "<ul><li><a href=#a>The first part</a></li><li><a href=#b>The second part</a></li></ul>"
    for between in ("<div class='share'>Share this</div>", contents, "<div class=share>Share</div>" + contents):
        assert html_text.main_text(f"<article><h1>The title</h1>{between}<p>{story}</p></article>") == f"The title\n{story}"
        assert html_text.main_text(f"<div><h1>The title</h1>{between}<h2>Part one</h2><p>{story}</p></div>") == f"The title\nPart one\n{story}"
    assert html_text.main_text(f"<article><h1>The title</h1><p>{story}</p><h3>Replies</h3><div class=comments>{story}</div></article>") == f"The title\n{story}"


# Made-up news in languages without a list of stop words.
FOREIGN = {
    "Мост": "Вчера в городе открыли новый мост через реку, который жители ждали больше десяти лет, и первые машины уже проехали по нему.",
    "Most": "Wczoraj w mieście otwarto nowy most nad rzeką, na który mieszkańcy czekali ponad dziesięć lat, i przejechały po nim pierwsze samochody.",
    "Bron": "Igår öppnades den nya bron över floden, som invånarna hade väntat på i mer än tio år, och de första bilarna körde över den.",
    "新しい橋": "昨日、市内で新しい橋が開通しました。住民は十年以上この橋を待っていました。最初の車がすでに橋を渡りました。",
}


@pytest.mark.parametrize("title", FOREIGN)
def test_pages_in_other_languages_are_kept(title):
    story, menu = FOREIGN[title], "<ul>" + "<li><a href=x>Link</a></li>" * 6 + "</ul>"
    wanted = f"{title}\n{story}\n{story}"
    assert html_text.main_text(f"{menu}<div><h1>{title}</h1><p>{story}</p><p>{story}</p></div><footer>{story}</footer>") == wanted
    notice = "<div>This is a page that is for all of you and that was made by us.</div>"
    assert html_text.main_text(f"{menu}{notice}<article><h1>{title}</h1><p>{story}</p><p>{story}</p></article>") == wanted


def test_licenses_and_chats(spark, docs):
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license_id string, text string")
    table = spark.createDataFrame([(1, "x\nRELEASED under the MIT licence!\ny"), (2, "Copyright 2020 A\nLicensed under CC BY 4.0"), (3, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in licenses.find_licenses(table, licenses.license_digests(known)).collect()}
    assert found == {(1, "MIT", False), (2, "CC-BY-4.0", True)}
    # Invented chat turns: 1 is a snapshot of 2, which 3 repeats.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yo"), (3, 0, "user", "hi"), (3, 1, "bot", "yo"), (4, 0, "user", None), (None, 0, "user", "hi")]
    assert {r["conv_id"] for r in chat.rendered(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()} == {2, 4}


def test_full_licenses_however_they_are_wrapped(spark):
    full = {name: text for name, text in licenses.KNOWN_TEXTS if len(text) > 1000}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(full)
    rows, expected = [], set()
    for name, text in full.items():
        for width in (50, 79):
            wrapped = "\n".join(part if "Copyright (C)" in part else textwrap.fill(part, width) for part in text.split("\n\n"))
            rows += [(len(rows), f"Copyright (c) 2020 A\n\n{wrapped}"), (len(rows) + 1, f"Some words.\n{wrapped}\nMore words."), (len(rows) + 2, wrapped[:-30])]
            expected |= {(len(rows) - 3, name, True), (len(rows) - 2, name, False)}
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license_id string, text string")
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.license_digests(known)).collect()
    long_ones = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in found if r["doc_id"] % 3 < 2}
    assert long_ones == expected


def test_notices_with_comment_marks_and_other_holders(spark, nothing):
    known = spark.createDataFrame(licenses.KNOWN_TEXTS, "license_id string, text string")
    digests = licenses.license_digests(known)
    header = next(text for name, text in licenses.KNOWN_TEXTS if "this file except" in text and len(text) < 1000)
    bsd = next(text for name, text in licenses.KNOWN_TEXTS if name == "BSD-3-Clause" and len(text) > 1000)
    # Holders are made up for the test.
    other = bsd.replace("the copyright holder nor", "Example Widgets, Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE WIDGETS, INC.")
    assert other != bsd
    code = "import x\n" + "\n".join("# " + line for line in textwrap.wrap(header, 70)) + "\nx()"
    rows = [(1, code, 0), (2, other, 0), (3, "Licensed under the MIT License.", 0), (3, "Licensed under the MIT License.", 0), (None, "x\nLicensed under CC BY 4.0.", 0), (4, "", 0), (5, bsd.replace("binary form", "any form"), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, license_id int")
    found = {tuple(r) for r in licenses.find_licenses(table, digests).select("doc_id", "license_id", "n_lines", "whole_text").collect()}
    assert found == {(1, "Apache-2.0", 1, False), (2, "BSD-3-Clause", 1, True), (3, "MIT", 2, True), (None, "CC-BY-4.0", 1, False)}
    assert licenses.find_licenses(nothing, digests).isEmpty()
    assert licenses.find_licenses(table, digests.limit(0)).isEmpty()
