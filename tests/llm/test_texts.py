"""Operators on single texts, against plain versions, round trips and held-out rows."""

from __future__ import annotations

import base64
import gzip
import json
import random
import re

import pytest
import tiktoken

from comarca.llm import byte_pairs, decontamination, html_text, language, personal_data, quality, queries, warc

SCHEMA = "doc_id bigint, text string, found string"
ODD = ["", " ", "a" * 3000, "\n\t  \r\n", "日本語 text, 12345 don't'LL", "👩‍👩‍👧 é́", "-" * 500, "The cat. " * 200]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(byte_pairs.default_rank_file())


def test_byte_pairs_equal_a_public_tokenizer_and_come_back(spark, small, ranks):
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})
    texts = [*ODD, *(row.text for row in queries.table(spark, small, "documents").select("text").collect())]
    rows = spark.createDataFrame([(at, text, "x") for at, text in enumerate(texts)] + [(-1, None, "x")], SCHEMA)
    for row in byte_pairs.encode_texts(rows, ranks, decoded=True).collect():
        assert row.token_ids == own.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()
        assert row.found == "x"


def test_prefix_tables_grow_by_appends_and_survive_edits(ranks):
    coder, rng = byte_pairs.BytePairCoder(ranks), random.Random(1)
    for _ in range(200):
        piece = "".join(rng.choices("abetinosh é", k=20)).encode()
        last = coder.extend(piece, [])
        assert coder.extend(piece, coder.extend(piece[:9], [])) == last
        changed, table = coder.replace(piece, last, 5, 8, b"ing")
        assert changed == piece[:5] + b"ing" + piece[8:] and table == coder.extend(changed, [])


def distance(pattern, text):
    """Fewest edits between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for number, character in enumerate(pattern, 1):
        new = [number]
        for at, other in enumerate(text, 1):
            new.append(min(row[at] + 1, new[-1] + 1, row[at - 1] + (character != other)))
        row = new
    return min(row)


def test_items_are_found_exactly_up_to_their_edit_budget(spark):
    """Made-up items and documents with a known number of edits."""
    rng = random.Random(4)
    words = "the of cat runs fast over green hill and stone river".split()
    items = [(at, " ".join(rng.choices(words, k=rng.randint(10, 30)))) for at in range(25)]
    rows = []
    for at, item in items:
        text = list(item)
        for _ in range(rng.randint(0, len(text) // 7)):
            text[rng.randrange(len(text))] = rng.choice(["", "q", "zz"])
        rows.append((at, f"{' '.join(rng.choices(words, k=9))}\n{''.join(text).upper()}  end", "x"))
    rows += [(90, None, "x"), (91, "", "x"), (92, "x" * 100_000, "x")]
    wanted = spark.createDataFrame([*items, (98, None), (99, "the"), items[0]], "item_id bigint, text string")
    found = decontamination.find_items(spark.createDataFrame(rows, SCHEMA), wanted).collect()
    expected = {
        (key, at): edits
        for key, text, _ in rows[:-3]
        for at, item in items
        if (edits := distance(item, decontamination.plain(text))) <= int(len(item) * decontamination.EDIT_RATE)
    }
    whole = {(key, 99): 0 for key, text, _ in rows[:-3] if "the" in decontamination.plain(text).split()}
    assert whole and {(row.doc_id, row.item): row.distance for row in found} == expected | whole
    assert len(found) == len(expected | whole)
    clean = decontamination.drop_contaminated(spark.createDataFrame(rows, SCHEMA), wanted.where("item_id != 99"))
    assert {row.doc_id for row in clean.collect()} == {key for key, _, _ in rows} - {key for key, _ in expected}
    assert clean.columns == ["doc_id", "text", "found"]


def test_short_items_are_found_as_whole_words():
    """Made-up questions."""
    items = ["What is 12 + 7?", "Who wrote Faust?", "Name the largest moon of Saturn.", "art", "首都は"]
    find = decontamination.ItemFinder(enumerate(items)).find
    found = lambda text: [(item, edits) for item, edits, *_ in find(text)]
    assert found("Q: what is  12 + 7? A: 19") == [(0, 0)] and found("what is 12 + 8?") == []
    assert found("Who wrote Faust?") == [(1, 0)]
    assert found("name the largest moons of saturn.") == [(2, 1)] and found("name the larger moons of saturn.") == []
    assert found("start party, art") == [(3, 0)] and found("start party") == []
    assert found("日本の首都はどこ") == [(4, 0)]


def base_spans(text):
    """The four basic kinds by their plain patterns."""
    number = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: not sum(v - 9 * (v > 9) for at, c in enumerate(d[::-1]) for v in [int(c) * (1 + at % 2)]) % 10
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(number(s)) <= 19 and luhn(number(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(number(s)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m[0])]


def test_basic_personal_data_equals_the_plain_patterns():
    """Made-up strings of the characters that matter."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("aB.@+- ()0123456789é", k=rng.randint(1, 60))) for _ in range(8000)] + ["@" * 9999, "1" * 9999]
    for text in texts:
        spans = [span[:3] for span in personal_data.find_spans(text) if span.kind in personal_data.KINDS[:4]]
        assert spans == base_spans(text), text


def test_context_decides_on_doubtful_spans():
    """Made-up account number, token and telephone numbers."""
    kinds = lambda text: [span.kind for span in personal_data.find_spans(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32, thanks") == ["iban"]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 33, thanks") == []
    assert kinds("call 030 1234 5678 now") == ["local_phone"] and kinds("sizes 030 1234 5678 now") == []
    assert kinds('token = "24be64439e3e49cf46b2d7c90f3602a3"') == ["secret"]
    text = "write to a.b@c.example soon"
    assert personal_data.mask(text, personal_data.find_spans(text)) == "write to <email> soon"


def test_account_numbers_end_before_the_words_that_follow():
    """Made-up account numbers."""
    found = lambda text: [text[span.start : span.end] for span in personal_data.find_spans(text) if span.kind == "iban"]
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    assert found(f"IBAN {german} BIC COBADEFF") == [german]
    assert found(f"ACCOUNT AB12 {british} {german} 2024 EUR") == [british, german]
    assert found(f"IBAN {german}BIC") == found(f"IBAN {german[:-1]}1 BIC") == []


PARAGRAPH = "A sentence with commas, more words, and an end that makes it long enough to count. "
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><p>{PARAGRAPH}</p></header><nav><a href=/>Home</a></nav><div id="cookie-notice">{PARAGRAPH}</div>
<div class="page"><div class="post-content"><h1>Head &amp; line</h1><p>{PARAGRAPH}<p>Half<b>way</b> <a href="x>y">link</a><br>next
<ul><li>one<li>two</ul><div class="ad">Buy</div><script>var t = "</p>";</script></div>
<div class="sidebar"><p>{PARAGRAPH * 3}</p></div></div>
<section id="comments"><article class="comment"><p>{PARAGRAPH * 9}</p></article></section><footer>{PARAGRAPH}</footer>"""


def test_many_spans_and_deep_pages_take_linear_time():
    # made-up contact line, and a page whose elements are never closed
    spans = personal_data.find_spans("call 555-123-4567 a@b.cc " * 30_000)
    assert len(spans) == 60_000 and spans[0].kind == "email" and spans[-1].kind == "local_phone"
    assert html_text.main_text("<div>" * 30_000 + "deep" + "</p>" * 30_000) == "deep"


def test_a_repeated_key_is_learned_from_once(spark):
    rows = [(0, "the cat sat on the mat", "en")] * 500 + [(4, "le chat est sur la table", "fr")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    once = language.fit_on_documents(documents.distinct())
    often = language.fit_on_documents(documents)
    assert often.languages == once.languages == ("en", "fr") and (often.weights == once.weights).all()


def test_the_article_is_found_between_what_surrounds_it(spark):
    expected = f"Head & line {PARAGRAPH}Halfway link next one two"
    rows = [(1, PAGE), (2, None), (3, ""), (4, "only &lt;text&gt;"), (5, "<p>short")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    found = {row.page_id: row.text for row in html_text.extract_main_text(pages).collect()}
    assert found == {1: expected, 2: "", 3: "", 4: "only <text>", 5: "short"}


def test_wrappers_with_misleading_names_keep_their_article():
    text, kept = f"<p>{PARAGRAPH}</p>" * 3, (PARAGRAPH * 3).strip()
    wrappers = [
        'div class="overflow-hidden"', 'div title="A hidden garden"', 'div data-hidden="false"', "form id=all",
        'div class="header-layout"', 'div class="comments-open"',
    ]
    for wrapper in wrappers:
        tag = wrapper.split()[0]
        for inner in (text, f"<article>{text}</article>"):
            page = f"<body><{wrapper}><nav>Home</nav>{inner}<div class=sidebar>Other</div></{tag}><footer>{PARAGRAPH}</footer>"
            assert html_text.main_text(page) == kept, page
    for hidden in ("div hidden", 'div style="display: none"', "div class=hidden", "form", "div class=related"):
        page = f"<article>{text}</article><{hidden}><p>{PARAGRAPH}</p></{hidden.split()[0]}>"
        assert html_text.main_text(page) == html_text.main_text(f"<body><div>{page}</div>") == kept


def test_languages_of_held_out_documents(spark, medium):
    documents = queries.table(spark, medium, "documents")
    known = {row.doc_id: row.lang for row in documents.collect()}
    found = queries.document_languages(spark, medium).where("held_out").collect()
    assert len(found) > 200 and sum(row.lang_pred == known[row.doc_id] for row in found) > 0.98 * len(found)
    model = language.fit_on_documents(documents)
    assert model.identify([None, "", "12 ###"]) == [("und", 0.0)] * 3
    switched = "the and of in that with is for der die und das ist nicht mit ein auf den"
    assert [run[2] for run in model.label_runs(switched)] == ["en", "de"]
    assert language.fit([], []).identify(["text"]) == [("und", 0.0)]


def test_places_of_a_language_are_counted_by_key(spark):
    texts = [(key, f"the cat sat on mat {key}", "en") for key in range(40)]
    once = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    expected = language.fit_on_documents(once, per_language=5)
    every = once.crossJoin(spark.range(9)).drop("id")
    assert (language.fit_on_documents(every, per_language=5).weights == expected.weights).all()


def test_quality_is_learned_from_one_text_a_key(spark, monkeypatch):
    learned, train = [], quality.train
    monkeypatch.setattr(quality, "train", lambda rows, good: learned.append(rows) or train(rows, good))
    texts = [(key, f"{'The cat sat on the mat. ' * (key % 7)}{key} ### {'x' * key}") for key in range(60)]
    once = spark.createDataFrame(texts, "doc_id bigint, text string")
    every = once.crossJoin(spark.range(9)).drop("id")
    for rows in (once, every):
        quality.fit_quality(rows, sample=20)
    assert len(learned[0]) == 20 and learned[0].tolist() == learned[1].tolist()


def test_quality_agrees_with_hand_made_labels(spark, medium):
    labels = {row.doc_id: row.quality for row in queries.table(spark, medium, "labels").collect()}
    found = {row.doc_id: row.good for row in queries.document_quality(spark, medium).collect()}
    assert sum(found[key] == bool(label) for key, label in labels.items()) > 0.95 * len(labels)
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.score_quality(empty, quality.fit_quality(empty)).count() == 0


def test_archives_come_back_and_derived_records_refer_to_them(spark, tmp_path):
    """Made-up responses, one of them cut short and one that is not a page."""
    def record(kind, name, block, length=None):
        return (f"WARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: http://x.example/{name}\r\n"
                f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {length or len(block)}", bytearray(block))

    page = "<title>T &amp; t</title><script>x</script><p>Ünï<b>code</b><p>two".encode()
    rows = [
        record("response", "one", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: s\r\n\r\n" + page),
        record("response", "two", b"HTTP/1.1 404 Gone\r\n\r\n", 999),
        record("request", "three", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "four", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG\xff\r\n\r\n"),
    ]
    for packed in (True, False):
        path = str(tmp_path / str(packed))
        warc.write_warc(spark.createDataFrame(rows, "headers string, block binary"), path, compressed=packed)
        back = warc.read_warc(spark, path)
        ends = lambda found: sorted((headers, bytes(block).rstrip()) for headers, block, *_ in found)
        assert ends(back.collect()) == ends(rows)
        assert back.where("not whole").count() == 1
    made = {(warc_type(row.headers), refers(row.headers)): row for row in warc.derive_records(back).collect()}
    assert set(made) == {(kind, name) for kind in ("conversion", "metadata") for name in ("<one>", "<two>", "<four>")}
    assert bytes(made["conversion", "<one>"].block).decode() == "T & t\nÜnïcode\ntwo".replace("T & t\n", "")
    assert "WARC-Truncated: length" in made["conversion", "<two>"].headers
    assert b'"server": "s"' in bytes(made["metadata", "<one>"].block)


def test_records_end_where_their_length_says(spark, tmp_path):
    """Made-up archives of both versions, with a page that quotes a record and one that is cut short."""
    def record(name, block, version="1.0", length=None):
        head = f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {length or len(block)}"
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    quote = b"HTTP/1.1 200 OK\r\n\r\n<pre>" + record("quoted", b"inner") + record("too", b"", "1.1") + b"\r\n\r\nWARC/1.x</pre>"
    blocks = {"a": b"first", "b": quote, "c": b"", "d": b"cut", "e": b"after", "f": quote + record("end", b"")}
    for version in ("1.0", "1.1"):
        data = b"".join(record(name, block, version, 30 if name == "d" else None) for name, block in blocks.items())
        for name, packed in (("plain.warc", data), ("packed.warc.gz", gzip.compress(data))):
            path = tmp_path / f"{version}-{name}"
            path.write_bytes(packed)
            rows = warc.read_warc(spark, str(path)).collect()
            found = {re.search("Record-ID: <(.*)>", row.headers)[1]: bytes(row.block) for row in rows}
            assert found == blocks and len(rows) == len(blocks)
            assert [row.headers for row in rows if not row.whole] == [row.headers for row in rows if "<d>" in row.headers]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rows = warc.read_warc(spark, str(tmp_path / "1.1-plain.warc")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(bytes(row.block) for row in rows) == sorted(blocks.values())


def test_metadata_has_every_value_of_a_repeated_header():
    block = b"HTTP/1.1 200 OK\r\nLink: <a>\r\nServer: s\r\nlink: <b>\r\n\r\n"
    headers = json.loads(warc.derive_response(block, "<one>")[2])["headers"]
    assert headers == {"link": ["<a>", "<b>"], "server": "s"}


def warc_type(headers):
    return re.search("WARC-Type: (.*)", headers)[1].strip()


def refers(headers):
    return re.search("WARC-Refers-To: (.*)", headers)[1].strip()


def test_every_query_runs_on_odd_tables(spark, odd):
    for job in (
        queries.leaked_benchmark_items, queries.token_digests, queries.personal_data_spans, queries.near_copy_groups,
        queries.copy_groups, queries.document_shards, queries.document_languages, queries.document_quality,
    ):
        found = job(spark, odd)
        assert found.count() == queries.table(spark, odd, "documents").count() or job is queries.leaked_benchmark_items


def test_short_parts_of_an_article_stay():
    text, kept = f"<p>{PARAGRAPH}</p>" * 3, (PARAGRAPH * 3).strip()
    named = "<div class='side-effects'>A</div><div class='notice-period'>B</div><p id='social-history'>C</p><p id='alert-levels'>D</p>"
    pages = {
        f"<div><section><h2>Head</h2><p>Short.</p></section><section>{text}</section></div>": f"Head Short. {kept}",
        f"<div><div>{text}</div><ul><li>one<li>two</ul><ul><li><a href=x>More pages</a></ul></div>": f"{kept} one two",
        f"<article>{text}</article><article><p>Short.</p></article>": f"{kept} Short.",
        f"<article>{text}{named}<div class='social-links'>X</div><p class='menu-extra'><a href=x>X</a></p></article>": f"{kept} A B C D",
        f"<header><h1>Site</h1></header><article><header><h1>Head</h1></header>{text}<header>X</header></article>": f"Head {kept}",
    }
    for page, expected in pages.items():
        assert html_text.main_text(f"<body><nav>Home</nav>{page}<footer>{PARAGRAPH}</footer>") == expected, page


def whole_distance(first, second):
    """Fewest edits that turn one text into the other."""
    row = list(range(len(second) + 1))
    for number, character in enumerate(first, 1):
        new = [number]
        for at, other in enumerate(second, 1):
            new.append(min(row[at] + 1, new[-1] + 1, row[at - 1] + (character != other)))
        row = new
    return row[-1]


def test_places_of_edited_items_are_those_of_the_closest_part():
    """Made-up items with letters missing, added and changed near their start."""
    rng = random.Random(9)
    for _ in range(60):
        item = "".join(rng.choices("abcdefghij", k=90))
        edited = [*item]
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(1, 12)
            edited[at : at + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
        before = "".join(rng.choices("klm", k=30))
        text = before + "".join(edited) + "klm" * 9
        ((_, edits, start, end),) = decontamination.ItemFinder([(1, item)]).find(text)
        assert edits == distance(item, text) == whole_distance(item, text[start:end])


def test_edit_budgets_grow_without_a_jump():
    budgets = [decontamination.allowed_edits(size) for size in range(300)]
    assert all(0 <= after - before <= 1 for before, after in zip(budgets, budgets[1:])) and budgets[299] == 29


def test_a_benchmark_in_parts_finds_what_one_search_finds(spark, monkeypatch):
    rng = random.Random(2)
    items = [(at, " ".join(rng.choices("the of cat runs fast over green hill".split(), k=25))) for at in range(12)]
    documents = spark.createDataFrame([(at, f"so {text} end", "x") for at, text in items] + [(99, None, "x")], SCHEMA)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    whole = sorted(map(tuple, decontamination.find_items(documents, wanted).collect()))
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", 500)
    assert sorted(map(tuple, decontamination.find_items(documents, wanted).collect())) == whole and len(whole) >= 12


def test_languages_are_learned_from_a_bounded_number_of_characters(spark, monkeypatch):
    rows = [(at, "the cat sat on the mat " * 500, "en") for at in (0, 1, 3)] + [(4, "le chat est sur la table " * 500, "fr")]
    learned = []
    monkeypatch.setattr(language, "fit", lambda texts, labels: learned.extend(texts))
    language.fit_on_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), characters=1000)
    assert learned and sum(map(len, learned)) <= 1000
