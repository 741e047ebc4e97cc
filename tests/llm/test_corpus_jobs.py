"""Small corpora made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import assert_same_rows
from tradelens.llm import (exact_dedup, licences, mixing, near_dedup, neighbours, packing, page_text, quality, repeats,
                           warc)
from tradelens.llm.tables import stored

SCHEMA = "doc_id long, text string, source string, recipe string, band string, seed string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


def _texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [_words(rng, n) for n in (1, 4, 5, 40, 300, 3000)]
    passage = _words(rng, 60)
    return [*texts, texts[4], texts[4], texts[4].replace(" ", "  "), texts[4] + " tail", texts[5][:9000],
            passage, f"before {passage} after", f"{passage}{passage}", "ab " * 400, None, "", " \n", "CC BY", "x" * 250]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "r", "b", "s") for i, t in enumerate(_texts())], SCHEMA)


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda d: F.lit(1)])
def test_equal_texts_whatever_the_identifiers(docs, identifier):
    texts = [t or "" for t in _texts()]
    want = [(i, max(j for j, u in enumerate(texts) if u == t), texts.count(t), t not in texts[i + 1:],
             hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)]
    assert_same_rows(exact_dedup.exact_duplicates(docs, identifier, 20, 90).collect(), want)


def test_near_duplicates_against_all_pairs(docs):
    sets = []
    for t in _texts():
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    want = [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    assert_same_rows(near_dedup.near_duplicates(docs).collect(), want)


def test_repeated_strings_against_every_place(docs):
    seen, want = set(), []
    for i, t in enumerate(_texts()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        want.append((i, len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(x for x, g in zip(data, gone) if not g)))
    got = [(*r[:4], bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got) == want


def test_rows_that_repeat_a_document_are_one(spark):
    rng = random.Random(8)
    a, b = _words(rng, 80), _words(rng, 90)
    rows = [(1, a), (1, a), (2, b), (3, a + b), (3, a + b)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed) for r in got if r.doc_id < 3} == {(1, 0), (2, 0)} and len(got) == 5
    third = [r for r in got if r.doc_id == 3]
    assert third[0] == third[1] and len(third[0].kept) < 2 and third[0].n_removed > 0


def test_archive_round_trip_over_small_ranges(spark, scratch):
    pages = [(i, None if i == 3 else f"http://h/{i}", h) for i, h in enumerate(
        ["<p>a</p>", "<p>a</p>", "", None, "é" * 5000, "\x1f\x8b\x08 no member"])]
    files = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    got = {r.page_id: r for r in warc.read_warc(files, split_bytes=97).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        0: ("revisit", 1), 1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(got[i].payload_bytes == len((h or "").encode()) for i, _, h in pages)
    assert bytes(got[4].payload).decode() == pages[4][2]


def test_packing_is_whole_and_within_capacity(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed(docs, tokenizer, capacity=256).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 256 and {r.doc_id for r in rows} == set(range(len(_texts())))
    assert len(ends) <= sum(r.length for r in rows) / 256 + 3


def test_token_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up: words with closing signs, special tokens, control characters and accents.
    texts = [*(t or "" for t in _texts()), "a<|endoftext|>b c|> <|endoftext|>", "don't! it's, 'tis dogs' x''s 12.5% é... É!! …a?",
             "\x1c a\x1fb c", "ΑΣ ΑΣ. İ! ß? İSTANBUL Éa ÉTÉ. Straße! Ǆ ŉ ẞ ﬁ Å한국 ᄀ", "<|startoftext|>, <|endoftext", "!!! ,a, a,", "a\u0301, \u0301! a\x00.b"]
    want = [found.ids for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in packing.token_ids(texts, path)] == want


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mixed_words(docs, block=16).collect()
    assert_same_rows(rows, mixing.mixed_words(docs.repartition(3), block=16).collect())
    assert len(rows) == len(_texts()) and all(r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 32
    assert mixing.targets([10, 10, 0], (3, 1)) == [20, 10, 0]


def test_mix_of_repeated_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, "a", 7, "x"), (1, text, "a", 7, "x"), (2, text, "a", 7, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mixed_id long, stretches string")
    got = mixing.mixed_words(df).collect()
    assert len(got) == 3 and all(r.taken <= 2 * r.size for r in got)
    assert abs(sum(r.taken for r in got) - got[0].target) <= 64
    mixed = mixing.mixed_documents(df.where("doc_id = 2"))
    assert mixed.columns == df.columns and {(r.mixed_id, r.stretches) for r in mixed.collect()} == {(7, "x")}


def test_small_sources_keep_their_share_of_the_mix(spark):
    sizes = {"a": 1, "b": 15, "c": 65, "d": 6000}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
    got = mixing.mixed_words(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0,)).collect()
    assert {r.size: r.taken for r in got if r.size < 100} == {1: 2, 15: 30, 65: 130}
    assert all(abs(r.taken - r.target) <= 64 for r in got)


def test_mixed_texts_are_passages_of_their_documents(spark):
    texts = {i: " " + "  ".join(f"{i}.{k}" for k in range(n)) + "\n" for i, n in enumerate((900, 700, 40, 3000))}
    docs = spark.createDataFrame([(i, t, "ab"[i == 3]) for i, t in texts.items()], "doc_id long, text string, source string")
    settings = {"weights": (1.0, 1.0), "share": 1.1}
    got = mixing.mixed_documents(docs, **settings).collect()
    assert all(r.text in texts[r.doc_id] for r in got)
    taken = {r.doc_id: r.taken for r in mixing.mixed_words(docs, **settings).collect()}
    assert {i: sum(len(r.text.split()) for r in got if r.doc_id == i) for i in texts} == taken
    assert len(got) > 8 and sum(r.text == texts[r.doc_id] for r in got) >= 3


def test_licence_with_a_spelling_error(spark):
    df = spark.createDataFrame([(1, "Relesed under the MIT license. All  rights\nreserved"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.licence_labels(df).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].base_labels, got[1].labels) == (1, 5, "reserved", "mit,reserved")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)


def test_a_notice_is_the_same_whatever_stands_in_the_next_document(spark):
    text = "under mozilla public licens"
    for after in ("e", "e and more", "x", "", "mozilla public license"):
        df = spark.createDataFrame([(1, text), (2, after)], "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r for r in licences.licence_labels(df).collect()}
        assert (got[1].labels, got[1].score) == ("mpl", 0.9)
        assert got[2].labels == ("mpl" if after.startswith("moz") else "")


def test_licences_against_each_text_alone(spark):
    rng = random.Random(9)
    texts = []
    for notice, _, errors in licences.NOTICES * 6:
        changed = list(notice)
        for _ in range(rng.randint(0, errors + 1)):
            changed[rng.randrange(len(changed))] = rng.choice(["x", "", "qq"])
        texts.append(" ".join([_words(rng, rng.randint(0, 3)), "".join(changed), _words(rng, rng.randint(0, 2))]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    together = {r.doc_id: r for r in licences.licence_labels(df.coalesce(1)).collect()}
    alone = {r.doc_id: r for r in licences.licence_labels(df.repartition(len(texts), "doc_id")).collect()}
    assert together == alone
    for i, text in enumerate(texts):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        for phrase, label in licences.PHRASES:
            n = sum(words[k:k + len(phrase.split())] == phrase.split() for k in range(len(words)))
            assert (label in together[i].base_labels.split(",")) == (n > 0)


def test_text_after_elements_named_like_scripts():
    assert page_text.main_text("<p>a</p><svg-icon></svg-icon><p>b</p>") == "a\n\nb"
    assert page_text.main_text("<title-bar>x</title-bar><p>a <svg-icon></svg-icon>b<svg width='1'/> c</p>") == "x\n\na b c"
    assert page_text.main_text("<svg viewBox='0 0 1 1'><text>no</text></svg><p>a</p><script>if (a < b) {}</script><p>b") == "a\n\nb"


def test_articles_keep_titles_and_shared_lists(spark):
    pages = [(i, f"http://h/{i}", f'<div><span>Menu</span></div><article><div class="entry-header"><h1>Dish {i}</h1></div>'
              f"<ul><li>Salt<li>Pepper</ul><p>Own {i}</article>") for i in range(8)]
    got = page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Dish {i}\n\nSalt\n\nPepper\n\nOwn {i}" for i in range(8)}


def test_site_template_goes_and_articles_stay(spark):
    pages = [(i, f"http://h/{i}", f"<div><span>Same on all</span></div><div><p>Own &amp; {i}<p>more</div>") for i in range(8)]
    got = page_text.page_texts(spark.createDataFrame([*pages, (9, None, None)], "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {**{i: f"Own & {i}\n\nmore" for i in range(8)}, 9: ""}


def test_copies_of_a_page_are_no_template(spark):
    notice = "<div>Notice</div>"
    pages = [*((i, "http://h/a", "<div>Copied page</div>") for i in range(8)),
             *((i, f"http://h/{i}", f"{notice if i < 16 else ''}<p>Own {i}") for i in range(10, 90))]
    got = page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {**{i: "Copied page" for i in range(8)}, **{i: f"Own {i}" for i in range(10, 90)}}


@pytest.mark.parametrize("wrapper", ['div class="content no-sidebar"', 'div id="page-with-comments"', "form action=/"])
def test_wrappers_of_an_article_stay(wrapper):
    page = (f'<{wrapper}><div class="sidebar">Side</div><article><p>Main <span class="ad">Buy</span>text</p>'
            f'<form>Send</form></article><div class="comments"><article class="comment">Nice</article></div></{wrapper.split()[0]}>')
    assert page_text.main_text(page) == "Main text"
    assert page_text.main_text(f"<{wrapper}>Alone</{wrapper.split()[0]}><p>Text") == "Text"


def test_nearest_with_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 100 = 0"), k=5).collect()
    found = 0
    for q in (0, 100, 200):
        true = sorted((float(np.linalg.norm(np.subtract(v, rows[q][1]))), i) for i, v in rows[:300] if i != q)[:5]
        found += len({i for _, i in true} & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 15 and found >= 14


def test_quality_on_labels_kept_for_testing(spark, small):
    root = os.path.join(os.path.dirname(small), "sf0.01")
    scores = quality.quality_scores_job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    held = scores.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.9


def test_pipeline_with_repeated_rows_and_ids(spark):
    rng = random.Random(3)
    a, b, c, d = (_words(rng, 200) for _ in range(4))
    rows = [*[(1, a, "s")] * 30, (2, b, "s"), (2, c, "s"), (None, d, "s"), (None, d, "s"), (None, a, "s"), (7, b, "s")]
    docs = stored(corpus_pipeline.with_row_ids(spark.createDataFrame(rows, "doc_id long, text string, source string")), "rows")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact_dedup", "near_dedup"):
        docs = stored(stages[name](spark, docs, ""), name)
        assert_same_rows(docs.select("doc_id", "text").collect(), [(1, a), (2, c), (None, d), (7, b)])
    texts = {1: a, 2: c, None: d, 7: b}
    got = stages["mixing"](spark, docs, "").collect()
    assert {r.doc_id for r in got} == set(texts) and all(r.text in texts[r.doc_id] for r in got)
    assert abs(sum(len(r.text.split()) for r in got) - 1.5 * 800) <= 64


def test_packed_sequences_can_be_put_together(spark):
    from tokenizers import Tokenizer
    rng = random.Random(5)
    rows = [(i // 2 if i else None, _words(rng, n), "s", i) for i, n in enumerate((900, 1, 3000, 40, 500, 700, 9000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_id long")
    passages = stored(dict(corpus_pipeline.STAGES)["mixing"](spark, stored(corpus_pipeline.with_row_ids(docs), "rows"), ""), "m")
    assert set(docs.columns) < set(passages.columns)
    got = dict(corpus_pipeline.STAGES)["packing"](spark, passages, "").collect()
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        ids = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(ids) and r.length == len(r.ids)
        ids += r.ids
    assert all(len(ids) <= packing.CAPACITY for ids in sequences.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for p in passages.collect():
        pieces = sorted((r for r in got if r.pipeline_row_id == p.pipeline_row_id), key=lambda r: r.piece)
        ids = [i for r in pieces for i in sequences[r.sequence_id][r.offset:r.offset + r.length]]
        assert ids == [*tokenizer.encode(p.text, add_special_tokens=False).ids, packing.END_ID]
        assert {r.doc_id for r in pieces} == {p.doc_id}


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(200)]
    # 4 changed words leave 176 of 216 shingles in common (0.81), 5 leave 171 of 221 (0.77).
    texts = [" ".join("new" + w if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words)) for n in (0, 4)]
    other = [f"v{i}" for i in range(200)]
    texts += [" ".join("new" + w if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(other)) for n in (0, 5)]
    docs = stored(corpus_pipeline.with_row_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "rows")
    got = dict(corpus_pipeline.STAGES)["near_dedup"](spark, docs, "").collect()
    assert sorted(r.doc_id for r in got) == [0, 2, 3]


def test_no_rows_give_no_rows(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, repeats.without_repeats, mixing.mixed_words,
                licences.licence_labels):
        assert job(none).count() == 0
