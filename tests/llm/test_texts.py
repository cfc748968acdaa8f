"""Language, benchmark passages, personal data, packing and pages on made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepgate.llm.decontamination import benchmark_overlap
from stepgate.llm.language import fit_tagger, language_of
from stepgate.llm.packing import hilbert_key, pack_documents
from stepgate.llm.page_text import extract_pages, main_text
from stepgate.llm.personal_data import personal_spans, redact, span_lists


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_languages_of_held_out_and_switching_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = fit_tagger(docs.where(~held_out), per_language=60, epochs=4)
    right = docs.where(held_out).select((language_of(F.col("text"), tagger).lang == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ²_!",), ("the and with that the of is " * 20 + "der die und nicht schen mit " * 20,)], "text string")
    *none, mixed = [r.found for r in odd.select(language_of(F.col("text"), tagger).alias("found")).collect()]
    assert all((r.lang, r.score, r.runs) == ("und", 0.0, []) for r in none)
    assert [r.lang for r in mixed.runs][::len(mixed.runs) - 1] == ["en", "de"]
    assert fit_tagger(docs.where("false")) is None


def test_overlap_equals_brute_force(spark, texts):
    random.seed(2)
    words = lambda n: [f"w{random.randrange(40)}" for _ in range(n)]
    items = [words(30), words(13), words(5), words(12)]
    rows = [(1, None), (2, "?!"), (3, " ".join(items[0]).upper()), (4, " ".join(words(50) + items[0][4:17] + words(9))), (5, "-".join(items[2])),
            (6, " ".join(items[0][:12])), (7, " ".join(items[3] + words(30_000))), (7, " ".join(items[1])), (None, " ".join(items[1] * 3))]
    table = [(k, " ".join(w)) for k, w in enumerate(items)] + [(8, " ".join(items[1])), (None, "w1"), (9, None), (0, " ".join(items[0]))]
    windows: dict = {}
    for k, text in table:
        w = (text or "").split()
        if k is not None and w:
            for i in range(max(1, len(w) - 12)):
                windows.setdefault(tuple(w[i : i + 13]), set()).add(str(k))
    expected = []
    for doc, text in rows:
        w, hit, met = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    met |= windows[tuple(w[i : i + n])]
                    hit |= set(range(i, i + n))
        expected.append((str(doc), len(w), len(hit), sorted(met)))
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    found = [(str(r.doc), r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(texts(rows), benchmark).collect()]
    assert sorted(found) == sorted(expected)


def test_personal_spans_and_redaction(texts):
    rows = [(1, "mail a@b.c_d@e.f now"), (2, "1.2.3.4.5.6.7.8 and 300.1.1.1"), (3, "4111 1111 1111 1111, 4111-1111-1111-1112"), (4, "é +44 20 7946 0958."),
            (5, None), (6, ""), (7, "9" * 40_000 + "@"), (8, "a@b.c"), (8, "a@b.c"), (None, "x@y.z")]
    docs = texts(rows)
    spans = personal_spans(docs)
    lists = span_lists(spans).collect()
    assert sorted(",".join(r.base_spans) for r in lists) == sorted(
        ["email:5:10,email:10:16", "ip:0:7,ip:8:15", "card:0:19", "phone:2:18", "email:0:5", "email:0:5"]
    )
    clean = redact(docs, spans)
    assert clean.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in clean.where("doc_id is null or doc_id != 7").collect() if r.text is not None) == sorted(
        [("1", "mail [EMAIL][EMAIL] now"), ("2", "[IP].[IP] and 300.1.1.1"), ("3", "[CARD], 4111-1111-1111-1112"), ("4", "é [PHONE]."), ("6", ""), ("8", "[EMAIL]"), ("8", "[EMAIL]"), ("None", "[EMAIL]")]
    )


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_an_exact_round_trip(texts, tokenizer):
    from tokenizers import Tokenizer

    rows = [(1, None), (2, ""), (3, "some words <|endoftext|> é"), (4, "long text " * 9000), (None, "x"), *((k, f"row {k}") for k in range(10, 40))]
    pieces = pack_documents(texts(rows), tokenizer, end_id=1).toPandas()
    plain = Tokenizer.from_file(tokenizer)
    for doc, text in rows:
        own = pieces[pieces.doc.isna() if doc is None else pieces.doc == doc].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.ids])
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert total <= 2048 and total & (total - 1) == 0
    assert pack_documents(texts([]), tokenizer, end_id=1).collect() == []


def test_main_text_of_pages(spark):
    body = "Real words of a paragraph. " * 5
    page = f"<head><title>t</title></head><body><ul class='menu'><li>Home</li></ul><div><p>{body}<p>Short &amp; last.</div><div id=comments><p>{body}</div><footer>f</footer>"
    assert main_text(page) == f"{body.strip()}\nShort & last."
    assert main_text("<nav>a</nav><article><h1>T</h1>x <b>y</b>\n z<script>'<p>'</script><aside>no</aside><p>end</article>out") == "T\nx y z\nend"
    table = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "<p>a<br>b", "old"), (3, "<p>a<br>b", "old")], "page_id int, html string, text string")
    assert [r.text for r in extract_pages(table).orderBy("page_id").collect()] == ["", "", "a b", "a b"]


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class='has-sidebar no-comments'", "div class='sidebar'", "form id=f"])
def test_wrappers_do_not_empty_a_page(wrapper):
    tag = wrapper.split()[0]
    page = f"<{wrapper}><nav>n</nav><article><p>Main text.</p><div class=comments><article>c</article></div></article></{tag}>"
    assert main_text(page) == "Main text."
    if wrapper != "div class='sidebar'":
        assert main_text(page.replace("article", "div")) == "Main text."


def test_short_and_linked_blocks_between_start_and_end_stay():
    body = "Real words of a paragraph. " * 5
    advert = "<div class=ad>Buy</div>"
    page = f"<h1><a href=x>Title</a></h1>{advert}<p>{body}</p>{advert}<p><a href=y>A linked paragraph</a></p><p>Short.</p><p>{body}</p>{advert}<p>The end.</p>"
    assert main_text(page) == f"Title\n{body.strip()}\nA linked paragraph\nShort.\n{body.strip()}\nThe end."


@pytest.mark.parametrize("mark", ["div", "article"])
def test_short_lines_around_the_main_text_stay(mark):
    """Made-up pages, with and without an element that marks the main text."""
    text = "<p>" + "A sentence of the story. " * 8 + "</p>"
    page = f"<{mark}><h1>Title</h1><div>By A</div><div>May</div>{text}<div class='cookie-banner'>Accept</div>{text}<p>a.</p><p>b.</p><p>c.</p><div class=site-footer>Legal</div></{mark}>"
    lines = main_text(page).split("\n")
    assert lines[:3] == ["Title", "By A", "May"] and lines[-3:] == ["a.", "b.", "c."] and len(lines) == 8
    assert "Accept" not in lines


def test_a_very_long_page_is_read_whole():
    page = "<main>" + "".join(f"<p>Paragraph {k} of a long story.</p>" for k in range(50_000)) + "</main>"
    assert main_text(page).count("\n") == 49_999


def test_a_long_document_that_repeats_a_long_item(spark, texts):
    """The item stands in the text twice, with a changed word in the second copy."""
    item = [f"w{k}" for k in range(6000)]
    other = [*item[:3000], "changed", *item[3001:]]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    (row,) = benchmark_overlap(texts([(1, " ".join(["a", *item, "b", *other]))]), benchmark).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (12_002, 11_999, ["1"])
