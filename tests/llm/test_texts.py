"""Operators that judge, encode or extract one text at a time."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barworks.llm import bpe, html_extraction, language_id, quality_rules

# Made up for the test: odd spacing, other scripts, special tokens in plain text.
ODD = [None, "", " \n\t ", "a", "Don't STOP<|endoftext|>now", "é́ ΑΣ İ ﬁ 中文 😀", "x y z", "ab " * 3000,
       "one two three four one two three", "same line\nsame line\n\nsame line"]


def frame(spark, texts):
    """Texts with ids, a null id, a repeated row and columns named like results."""
    rows = [(i or None, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, kept string, ids string")


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    words = "".join(chr(c) + (" " if c % 7 == 0 else "") for c in range(33, 1500))
    encoded = bpe.encode(frame(spark, [*ODD, words, "a" * 50, "ababababa" * 9]), path)
    for row in bpe.decode(encoded, path).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    assert encoded.limit(0).count() == 0


def test_encoder_forgets_without_losing_words(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 2)
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    import pyarrow as pa
    first = encoder.encode(pa.array(["alpha beta gamma"])).to_pylist()
    assert encoder.encode(pa.array(["alpha beta gamma", "delta alpha"])).to_pylist()[:1] == first


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    good = ["The quiet river %d ran past old stone houses and every evening its keeper counted boats by name, "
            "then wrote what each one carried into a heavy book that nobody else had ever read or asked about, "
            "which suited him, since silence was the one thing he had always wanted from this work." % i for i in range(60)]
    loud = [g.upper().replace(" ", "!! ") for g in good[:8]]
    measured = quality_rules.measure(frame(spark, [*ODD[:7], *ODD[8:], *good, *loud]))
    for row in measured.collect():
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == counts(row["text"])
    judged = quality_rules.judge(measured, quality_rules.fit(measured)).collect()
    assert all(r["kept"] == (r["text"] in good) for r in judged)
    empty = measured.limit(0)
    assert quality_rules.judge(empty, quality_rules.fit(empty)).count() == 0


def test_languages_of_unseen_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = language_id.fit(docs.filter("doc_id % 5 <> 0"))
    held_out = docs.filter("doc_id % 5 = 0 AND n_chars > 100")
    told = language_id.identify(held_out, model, declared=None, address=None)
    assert told.filter("language = lang AND kept").count() >= 0.97 * held_out.count()
    odd = language_id.identify(frame(spark, [None, "", "123 456", *["der und die ist nicht"] * 2]), model,
                               declared=None, address="kept").collect()
    assert [r["language"] for r in odd[:3]] == ["und"] * 3 and not any(r["kept"] for r in odd[:3])
    assert language_id.identify(docs.limit(0), language_id.fit(docs.limit(0))).count() == 0


def test_rare_languages_are_told(spark, sf_small):
    # Made up for the test: Finnish words in random order stand for a rare language.
    words = ("talo järvi metsä ja on ei kuin mutta hän sanoi että vanha mies käveli pitkin rantaa kun aurinko laski "
             "illalla myöhään kotiin tullessaan lapset olivat jo nukkumassa yöllä satoi lunta").split()
    rare = [" ".join(random.Random(i).choices(words, k=150)) for i in range(16)]
    many = spark.read.parquet(f"{sf_small}/documents.parquet").select("text", "lang").crossJoin(spark.range(20)).drop("id")
    model = language_id.fit(many.union(spark.createDataFrame([(t, "fi-FI") for t in rare[:8]], "text string, lang string")))
    docs = spark.createDataFrame([(i, t, "fo" if i > 12 else None, None) for i, t in enumerate(rare)],
                                 "id long, text string, lang string, source string")
    found = {r["id"]: (r["language"], r["kept"]) for r in language_id.identify(docs, model).collect()}
    assert found == {i: ("fo" if i > 12 else "fi", True) for i in range(16)}


def test_markup_language(spark):
    pages = spark.createDataFrame([("<!DOCTYPE html><HTML class='x' lang=\"fr-CA\">",), ("<html>",), (None,)], "h string")
    assert [r[0] for r in pages.select(language_id.markup_language(F.col("h"))).collect()] == ["fr", None, None]


PAGE = """<html lang="en"><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
<nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>{article}<footer>&copy; Site</footer></body>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>A &amp; B</h1><p>One\n  <b>two</b>&nbsp;three<p>Four<br>five</article>", "A & B\n\nOne two three\n\nFour five"),
    ("<article><p>Text</p><form>Mail <input></form><section id='comments'><p>Nice!</p></section></article>", "Text"),
    ("<div><p>No article here</p></div><aside>More</aside>", "No article here"),
    ("", ""),
])
def test_main_text(article, text):
    blocks = html_extraction.page_blocks(PAGE.format(article=article))
    assert "\n\n".join(t for t, _ in blocks) == text


def test_boxes_of_a_site_template_go(spark):
    box = "<div>Follow our paper on all channels</div>"
    html = ["<article>%s<p>Story %d is told here at some length, longer than the box.</p></article>" % (box, i)
            for i in range(12)]
    rows = [(i, "http://site.org/%d" % i, h) for i, h in enumerate(html)]
    rows += [(20 + i, "http://copies.org/%d" % i, html[0]) for i in range(12)] + [(None, None, None), (50, "", "")]
    found = {r["page_id"]: r["text"] for r in html_extraction.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 is told here at some length, longer than the box."
    assert found[25].startswith("Follow our paper")  # copies of one page are no template
    assert found[None] == found[50] == ""


def test_boxes_that_some_articles_share_stay(spark):
    def page(i, box, around):
        return f"<{around}>{box}<p>Story {i} is told here at some length, longer than the box.</p></{around}>"

    answers, follow = "<ul><li>Yes</li><li>No</li></ul>", "<div>Follow our paper</div>"
    rows = [(i, "http://big.org/%d" % i, page(i, answers if i < 12 else "", "article")) for i in range(60)]
    rows += [(1000 + i, "http://plain.org/%d" % i, page(i, answers if i < 12 else follow if i < 60 else "", "section"))
             for i in range(400)]
    found = {r["page_id"]: r["text"] for r in html_extraction.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].startswith("Yes\n\nNo\n\nStory 3") and found[1003].startswith("Yes\n\nNo\n\nStory 3")
    assert found[1030].startswith("Story 30")


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><body><p>No end of the head.</p>", "No end of the head."),
    ("<head><title>T</title><p>Nor a body.", "Nor a body."),
    ("<article><h2 id='related-work'>Related work</h2><p>Text.</p></article>", "Related work\n\nText."),
    ("<article><section id='search'>How a search works.</section></article>", "How a search works."),
    ("<article><p class='ad-hoc'>Ad hoc.</p><div class='share-price'>12 euros</div></article>", "Ad hoc.\n\n12 euros"),
    ("<article><p>Text.</p><div class='related posts'><a href='/a'>One</a> <a href='/b'>Two</a></div></article>", "Text."),
    ("<article><p>Text.</p><div class='comments'>First!</div></article>", "Text."),
    ("<div class='site-nav'>Home</div><p>Text.</p><div id='cookie-banner'>We use cookies</div>", "Text."),
])
def test_only_furniture_is_left_out(html, text):
    assert "\n\n".join(block for block, _ in html_extraction.page_blocks(html)) == text


def test_no_pages_give_no_texts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text int, _host string")
    assert html_extraction.extract(pages).count() == 0
