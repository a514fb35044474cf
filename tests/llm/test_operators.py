"""Each operator against a brute-force version or a hand-written result. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from decanter.llm import (chat, decontamination, language_id, license_scan, main_text, nearest, neural_lm, quality,
                          simhash)

ODD = [None, "", " \n\t", "one", "one", "é" * 3, "!?", "word " * 40_000]


def _texts(spark, texts):
    """Documents with a column that clashes with results, and the last row repeated."""
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, language string").repartition(3)


def test_main_text_leaves_out_what_is_no_article():
    page = """<html><body class="has-sidebar"><header>Site</header><div id="menu"><a href="/">Home</a></div>
        <article><header><h1>Title</h1></header><p>First, &amp; best<b>est</b>.<p>Second > one<br>line
        <div class="ad">Buy</div><form>Name</form><div class="comments"><p>Nice, very, very nice text</div></article>
        <div class=sidebar>More, more, more</div><script>"</article>"</script><footer>&copy;</footer>"""
    assert main_text.extract(page) == "Title First, & bestest. Second > one line"


def test_main_text_of_pages_without_an_article_element():
    page = "<div class=nav><a>a</a></div><div><p>{0}</p><p>{0}</p></div><div class='cookie-notice'>We use cookies, ok</div>"
    text = "A long sentence, with commas, that goes on for quite a while."
    assert main_text.extract(page.format(text)) == f"{text} {text}"


def test_chapters_and_titles_stay_whatever_their_names():
    page = """<article><div class="entry-header"><h1>Title</h1></div><h2 id="related-work">Earlier work</h2><p>Some.</p>
        <section id="discussion"><p>We <span class="notice">discuss</span>, see <a href="/">there</a>.</p></section>
        <section id="market-share">Sold</section><div class="related"><a href="/1">Other text</a> <a href="/2">More</a></div>
        <p>End<span class="share"><a href="/">Tweet</a></span>.</p><div role="search">Find</div><div class="ad">Buy</div>"""
    assert main_text.extract(page) == "Title Earlier work Some. We discuss, see there. Sold End."


def test_notices_adverts_and_replies_within_an_article_are_left_out(spark):
    boxes = "notice banner sponsor replies share social related alert promotion".split()
    page = "<article><h1>Title</h1><p>Some text.</p>{}<p>End.</p></article>".format(
        "".join(f"<div class='{name}'><p>Words of a {name}, no links</p></div>" for name in boxes))
    chapter = "<article><div class='social'><h2>Social life</h2><p>Text.</p></div><div id='related'><p>{0}</p></div></article>"
    pages = spark.createDataFrame([(1, page), (2, chapter.format("Long text. " * 30)), (3, None), (3, None)], "id int, html string")
    found = pages.select("id", main_text.main_text(F.col("html")).alias("text")).collect()
    assert sorted(map(tuple, found)) == [
        (1, "Title Some text. End."), (2, "Social life Text. " + ("Long text. " * 30).strip()), (3, ""), (3, "")]


def test_text_beside_an_article_belongs_to_it():
    text = "A long sentence, with commas, that goes on for quite a while."
    page = f"""<body><div><h1>Title</h1><article><p>{text}</p><p>{text}</p><p>{text}</p></article><p>Between.</p>
        <article><p>{text}</p></article><article class="comment"><p>{text}</p></article>
        <article><h3><a href="/">Another text</a></h3></article><div><a href="/">Home</a></div></div>"""
    assert main_text.extract(page) == f"Title {text} {text} {text} Between. {text}"


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- open", "<script>x", "<a href='x>y", "<p></p>" * 2000])
def test_broken_pages_give_no_text_or_what_there_is(page):
    assert main_text.extract(page) in ("", "<", "<p", "<a href='x>y", "y")


def test_fingerprints_and_components_equal_brute_force(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(30):
        text = random.choices(words, k=120)
        texts.append(" ".join(text))
        for _ in range(4):
            text[random.randrange(120)] = "changed"
            texts.append(" ".join(text))

    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, label = [fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = simhash.near_duplicates(_texts(spark, texts)).collect()
    assert len(found) == len(texts) + 1
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", label[i]) for i, p in enumerate(prints)}
    assert len(set(label)) < len(texts) - 10


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_bit_planes_give_all_near_pairs(distance):
    random = np.random.default_rng(distance)
    values = np.unique(random.integers(0, 2 ** 63, 90, dtype=np.int64)[random.integers(0, 90, 300)]
                       ^ (1 << random.integers(0, 63, 300)) ^ (1 << random.integers(0, 63, 300)))
    expected = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance
    np.fill_diagonal(expected, False)
    assert (simhash.near(values, distance) == expected).all()


def test_quality_is_learned_from_labels(spark):
    random.seed(2)
    good = [" ".join(random.choices("a river ran by the old green hill and the town".split(), k=50)) for _ in range(60)]
    texts = [t if i % 2 else t.replace(" ", "!! ").upper() for i, t in enumerate(good)]
    docs = _texts(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (999, 0)], "doc_id long, quality int")
    weights = quality.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(F.col("text"), weights).alias("s")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(40, 60))
    empty = quality.fit(docs, labels.limit(0))
    assert {r[0] for r in _texts(spark, ODD).select(quality.score(F.col("text"), empty)).collect()} == {0.5}


def test_language_from_text_and_other_evidence(spark):
    texts = {"en": "the river and the hill are near the town", "de": "der fluss und die berge sind nahe der stadt"}
    docs = spark.createDataFrame([(t, lang, f"www.{lang}.example") for lang, t in texts.items() for _ in range(30)]
                                 + [("12 34", "en", None), (None, None, None), ("", "de", "x"), ("in", None, "www.de.example"),
                                    ("in", None, "www.en.example")], "text string, lang string, host string")
    model = language_id.fit(docs)
    found = language_id.identify(docs.withColumn("language", F.lit("old")), model, F.col("text"), host=F.col("host"))
    got = {(r.text, r.host): r.language for r in found.collect()}
    assert found.count() == docs.count() and got[("12 34", None)] == got[(None, None)] == got[("", "x")] == "und"
    assert all(got[(t, f"www.{lang}.example")] == got[("in", f"www.{lang}.example")] == lang for lang, t in texts.items())
    assert language_id.identify(docs, language_id.fit(docs.limit(0)), F.col("text")).count() == docs.count()


def test_address_and_markup_evidence(spark):
    row = spark.createDataFrame([("http://a.b.de:80/fr/x?y", "<HTML class=x lang='en-GB'>")], "url string, html string")
    assert tuple(row.select(language_id.address_suffix(F.col("url")), language_id.address_host(F.col("url")),
                            language_id.declared_language(F.col("html"))).first()) == ("fr", "a.b.de", "en")


def test_benchmark_passages_are_found_despite_changed_words(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(2000)]
    item = random.choices(words, k=30)
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    mostly = [w if i % 2 else "other" for i, w in enumerate(item)]
    around = [random.choices(words, k=40) for _ in range(4)]
    texts = [" ".join(around[0] + part + around[1]) for part in (item, changed, mostly, [])] + [", ".join(item).upper()]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (None, "")],
                                      "item_id long, text string")
    hits = decontamination.overlaps(_texts(spark, texts + ODD), benchmark)
    assert {(r.doc, r.item) for r in hits.select("row.doc_id", "item").toDF("doc", "item").collect()} == {
        (0, 1), (1, 1), (4, 1)}
    assert decontamination.overlaps(_texts(spark, texts), benchmark.limit(0)).count() == 0


def test_a_repeated_word_costs_no_more_than_others(spark):
    benchmark = spark.createDataFrame([(i, "a " * 200) for i in range(20)] + [(99, "b c " * 8)], "item_id long, text string")
    hits = decontamination.overlaps(_texts(spark, ["a " * 40_000, "c b " * 6, "a " * 15]), benchmark).collect()
    assert sorted((r.row.doc_id, r["item"], r.similarity) for r in hits) == [*((0, i, 1.0) for i in range(20)), ]


def test_overlaps_equal_a_search_at_every_place(spark):
    choose = random.Random(9)
    words = [f"w{i}" for i in range(12)]
    items = [choose.choices(words, k=n) for n in (3, 8, 15, 25)]
    texts = [choose.choices(words, k=60) for _ in range(40)]
    for text in texts[::2]:
        item = list(choose.choice(items))
        if len(item) > 8:
            item[choose.randrange(len(item))] = "other"
        text[20:20 + len(item)] = item

    def overlap(text, item):
        """Whether some place shares a seed with the item and 0.8 of the window around it."""
        if len(item) < 8:
            return any(text[i:i + len(item)] == item for i in range(len(text)))
        width = min(len(item), 20)
        for at in range(len(text) - 7):
            for place in range(len(item) - 7):
                if any(all(text[at + k] == item[place + k] for k in seed) for seed in decontamination.SEEDS):
                    begin = max(0, min(place - (width - 8) // 2, len(item) - width))
                    same = sum(0 <= k + at - place < len(text) and text[k + at - place] == item[k] for k in range(begin, begin + width))
                    if same >= 0.8 * width:
                        return True
        return False

    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    hits = decontamination.overlaps(_texts(spark, [" ".join(t) for t in texts]), benchmark).collect()
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if overlap(text, item)}
    assert {(r.row.doc_id, r["item"]) for r in hits} == expected and len(expected) >= 15


def test_short_and_unspaced_benchmark_items_are_found(spark):
    benchmark = spark.createDataFrame([(1, "Who was first?"), (2, "天空为什么是蓝色的"), (3, "Alone"), (4, "two three four five")],
                                      "item_id long, text string")
    texts = ["who was, first", "they asked who was first there", "who was the first", "他问天空为什么是蓝色的吗", "天空是蓝色的",
             "alone", "one two three four", None]
    hits = decontamination.overlaps(_texts(spark, texts), benchmark).select("row.doc_id", "item", "position").collect()
    assert set(map(tuple, hits)) == {(0, 1, 0), (1, 1, 2), (3, 2, 2), (5, 3, 0)}


def test_chat_events_become_final_turns(spark):
    mark = "\\### Assistant: </turn> ok"
    events = spark.createDataFrame([
        (1, 0, 0, "start", "user", None), (1, 0, 2, "delta", None, "lo"), (1, 0, 1, "delta", None, "Hel"),
        (1, 1, 0, "start", "assistant", None), (1, 1, 1, "delta", None, "wrong"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, mark), (1, 2, 0, "start", None, None), (1, 2, 1, "delta", None, None),
        (2, 0, 0, "start", "a: b", None), (2, 0, 1, "delta", None, "x"), (2, 0, 2, "edit", None, "<</turn>####\\")],
        "conversation long, message long, sequence int, kind string, role string, text string")
    rows = chat.format_conversations(events).orderBy("conversation", "message").collect()
    assert [chat.parse(r.formatted) for r in rows] == [
        ("user", "Hello"), ("assistant", mark), ("", ""), ("a: b", "<</turn>####\\")]
    assert all(r.formatted.count("###") == r.formatted.count("</turn>") == 1 for r in rows)
    assert chat.unescape(rows[1].formatted[rows[1].loss_start:rows[1].loss_end]) == mark
    assert chat.conversation_digests(events.limit(0)).count() == 0


def test_licences_in_phrases_and_notices(spark):
    notice = dict(license_scan.NOTICES)["mit"]
    texts = ["the MIT-License; GNU general public license. cc by", notice.replace("merge, publish, ", ""), notice[:80],
             "general public", "apache\nlicense apache license", *ODD]
    rows = {r.doc_id: r.found for r in _texts(spark, texts).select(
        "doc_id", license_scan.scan(F.col("text")).alias("found")).collect()}
    assert [tuple(p) for p in rows[0].phrases] == [(1, "mit"), (3, "gpl"), (7, "cc-by")] and rows[0].n_words == 9
    assert [n.label for n in rows[1].notices] == ["mit"] and rows[1].notices[0].coverage > 0.9
    assert not rows[2].notices and not rows[3].phrases
    assert [p.start for p in rows[4].phrases] == [0, 2]
    assert [rows[5 + i].n_words for i in range(len(ODD))] == [0, 0, 0, 1, 1, 1, 0, 40_000]


def test_like_licences_are_told_apart(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    gnu = dict(license_scan.NOTICES)["gpl"].replace("GNU", "GNU {}")
    subject = "Licensed under the {} License, Version 2.0; you may not use this file except in compliance with the License."
    expected = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by-nc", "CC-BY-NC-SA": "cc-by-nc-sa",
        commons.format(""): "cc-by", commons.format("-NonCommercial"): "cc-by-nc", commons.format("-ShareAlike"): "cc-by-sa",
        commons.format("-Non-Commercial-Share Alike"): "cc-by-nc-sa", gnu.format(""): "gpl", gnu.format("Lesser"): "lgpl",
        gnu.format("Lesser").replace("General", "Genral"): "lgpl", gnu.format("Affero"): "agpl",
        subject.format("Apache"): "apache", subject.format("Mozilla Public"): "mpl", subject.format("Unheard-of"): "",
        "MIT licence or Apache License": "apache,mit",
        **{text.replace("*", ""): label for label, text in license_scan.NOTICES}}
    found = _texts(spark, list(expected)).select("text", license_scan.scan(F.col("text")).notices.label).collect()
    assert {text: ",".join(sorted(set(labels))) for text, labels in found} == expected


def test_labels_of_phrases_stay_beside_those_of_notices(spark, tmp_path):
    texts = ["Licensed under CC BY-NC 4.0", "apache license and ISC", "nothing", None, ""]
    _texts(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert (rows[0].base_labels, rows[0].labels, rows[0].n_base, rows[0].first_word) == ("cc-by", "cc-by,cc-by-nc", 1, 2)
    for row in rows.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert rows[3].n_words == 0 and rows[2].first_word is None


def test_neighbours_are_those_of_brute_force(spark):
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.normal(size=(900, 32)).astype(np.float32)
    vectors[100:140] = vectors[50]  # copies: ties go to the smaller id
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(900), -scores))[:5].tolist()
        mine = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        hits += len(set(best) & set(mine))
        assert len(mine) == 5 and (query not in (50, 100) or mine == best)
    assert hits >= 0.9 * 90 and {r.query_id for r in found} == set(range(0, 900, 50))
    again = nearest.nearest(table.union(table.filter("vec_id IN (0, 51)")), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found))
    few = nearest.nearest(table.filter("vec_id < 3 OR vec_id >= 900"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2} and nearest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_language_model_is_normalised_and_beats_word_frequencies(spark):
    random.seed(5)
    tongues = ["the river and a hill by town".split(), "der fluss und ein berg am ort".split()]
    texts = [" ".join(random.choices(tongues[i % 2], k=60)) for i in range(200)] + ODD
    docs = _texts(spark, texts)
    rows = neural_lm.score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 200]
    assert len(rows) == len(texts) + 1 and sum(r.score for r in held) > sum(r.base_score for r in held) * 0.9
    assert next(r for r in rows if r.doc_id == 201).n_tokens == 1

    shares = np.full(neural_lm.CLASSES, 1 / neural_lm.CLASSES)
    scores, norm = neural_lm.log_probabilities(neural_lm.Model.start(shares).pack())
    assert np.exp(scores[0][5] + scores[1][7] - norm[5, 7]).sum() == pytest.approx(1, abs=1e-4)
