"""Operators on texts against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import time
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from market_mart.llm import byte_pairs, components, language, leaks, main_text, near_texts, near_vectors, quality, repeats, shards, site_lines
from market_mart.llm.queries import rank_path

DOCS = "doc_id long, text string, lang string, source string, row string, words string"


def words(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: singles, exact and near copies, a chain of edits, nulls, blanks and a very long text."""
    rng = random.Random(7)
    texts = [" ".join(words(rng, rng.randint(1, 120))) for _ in range(40)]
    texts += texts[:5] + [None, None, "", "   ", "x" * 49, "é" * 300, " ".join(words(rng, 20_000))]
    base = words(rng, 100)
    for i in range(12):
        base = base[:]
        base[rng.randrange(100)] = f"edit{i}"
        texts.append(" ".join(base))
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, "extra", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_repeats_equal_brute_force(docs):
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    first, rows = {}, [(r["doc_id"], (r["text"] or "").encode()) for r in docs.orderBy("doc_id").collect()]
    for key, data in rows:
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], key)
    assert len(found) == len(rows)
    for key, data in rows:
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key:
                covered[i : i + 50] = True
        assert bytes(found[key]["kept"]) == np.frombuffer(data, np.uint8)[~covered].tobytes()
        assert sum(found[key]["ends"]) - sum(found[key]["starts"]) == covered.sum()


def test_repeated_strings_equal_sorted_prefixes():
    text = np.frombuffer(("abcabcabd" * 30 + "xyz" + "abcabcabd" * 9).encode(), np.uint8)
    order, interval = repeats.repeated_strings(text)
    prefix = [text[i : i + 50].tobytes() for i in order]
    assert all((prefix[i] == prefix[i + 1]) == (interval[i] == interval[i + 1]) for i in range(len(order) - 1))


def test_shared_anchors_of_many_blocks_are_found_at_once():
    rng = np.random.default_rng(5)
    names = [np.unique(rng.integers(0, 1 << 20, 400, np.uint32)) for _ in range(4000)]
    rows = pd.DataFrame({"bucket": 0, "block": range(4000), "single": [n[10:].tobytes() for n in names], "several": [n[:10].tobytes() for n in names]})
    started = time.process_time()
    found = repeats.shared_anchors(rows)
    assert time.process_time() - started < 2  # a search of its own for each block takes several times as long
    times = np.bincount(np.concatenate(names + [n[:10] for n in names]))
    for n, shared in zip(names, found["shared"]):
        assert sorted(np.frombuffer(shared, np.uint32)) == [x for x in n if times[x] > 1]


def test_near_groups_equal_all_pairs(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    full = [(k, t) for k, t in rows if t and t.strip()]
    group = {k: k for k, _ in rows}
    for a, x in full:
        for b, y in full:
            if a < b and near_texts.similarity(x, y) >= 0.8 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {r["doc_id"]: r["group"] for r in near_texts.near_groups(docs).collect()} == group


def test_pipeline_keeps_one_of_repeated_rows_and_all_texts_of_an_id(spark):
    rng = random.Random(6)
    a, b, c = (" ".join(words(rng, 40)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (3, b), (4, c), (None, c), (None, c), (5, None)]
    docs = spark.createDataFrame([(*r, None, None, None, None) for r in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (2, b), (4, c), (None, c), (5, None)]))


def test_similarity_is_plain_jaccard_without_repeats():
    a, b = "a b c d e f g h i j k l".split(), "a b c d e f g h i j k x y".split()
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    expected = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert near_texts.similarity(" ".join(a), " ".join(b)) == pytest.approx(expected)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)]
    found = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3}


def test_byte_pairs_equal_the_library_and_decode(docs):
    path = rank_path()
    rows = docs.select("text", byte_pairs.encode(F.col("text"), path).alias("ids"))
    rows = rows.select("text", "ids", byte_pairs.decode(F.col("ids"), path).alias("raw")).collect()
    codec: tiktoken.Encoding = byte_pairs.encoding(path, byte_pairs.SPLIT_PATTERN)
    for row in rows:
        assert row["ids"] == codec.encode_ordinary(row["text"] or "")
        assert bytes(row["raw"]) == (row["text"] or "").encode()
    odd = "a\x1c b  c\n\n d's 12x  " * 50
    assert sum((codec.encode_ordinary(p) for p in byte_pairs.pieces(odd, 7)), []) == codec.encode_ordinary(odd)


def test_shards_are_even_and_gapless(docs):
    placed = shards.assign_shards(docs.unionByName(docs.limit(3)).withColumn("doc_id", F.nullif("doc_id", F.lit(4)))).toPandas()
    counts = placed.groupby("shard")["slot"].agg(["size", "nunique", "max"])
    assert len(placed) == docs.count() + 3 and len(counts) == 8 and counts["size"].max() - counts["size"].min() <= 1
    assert (counts["size"] == counts["nunique"]).all() and (counts["max"] == counts["size"] - 1).all()


def test_site_lines_drop_boilerplate_of_one_host_only(spark):
    rows = [(i, f"menu\nstory {i}\n\nend {i}" if i < 30 else "menu" if i < 35 else None, "en", "a" if i < 30 else "b", "", None) for i in range(37)]
    found = {r["doc_id"]: r["text"] for r in site_lines.drop_site_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: f"story {i}\n\nend {i}" if i < 30 else "menu" if i < 35 else None for i in range(37)}


def test_leaks_survive_replaced_words(spark, docs):
    rng = random.Random(3)
    item = words(rng, 30)
    changed = item[:]
    changed[9] = changed[21] = "other"
    texts = [" ".join(words(rng, 50) + changed + words(rng, 5)), " ".join(item).upper(), " ".join(item[:8]), None, ""]
    leaky = spark.createDataFrame([(900 + i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = leaks.find_leaks(docs.unionByName(leaky), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(900, 1), (901, 1)}
    assert leaks.drop_leaks(leaky, found).count() == 3


def test_site_lines_go_by_share_on_small_hosts(spark):
    rows = []
    for pages, stays in ((5, 2), (20, 2), (50, 5)):
        for i in range(pages):
            lines = ["menu"] * (i <= stays) + ["quote"] * (i < stays) + [f"story {i}"]
            rows.append((len(rows), "\n".join(lines), "en", f"host{pages}", "\n".join(lines[-1 - (i < stays) :]), None))
    found = site_lines.drop_site_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 75 and all(r["text"] == r["row"] for r in found)


def test_masks_meet_items_with_any_fifth_of_their_words_replaced():
    for n in range(leaks.MIN_WORDS, leaks.WINDOW_WORDS + 1):
        masks = leaks.SHORT_MASKS if n < leaks.SHORT_ITEM else leaks.MASKS
        placed = [{at + i for i, bit in enumerate(mask) if bit == "1"} for mask in masks for at in range(n - len(mask) + 1)]
        assert all(any(p.isdisjoint(replaced) for p in placed) for replaced in itertools.combinations(range(n), n // 5))


def test_leaks_meet_short_items_with_words_replaced(spark):
    rng = random.Random(8)
    rows, items = [], []
    for n, replaced in ((20, (3, 7, 11, 15)), (15, (4, 8, 12)), (15, (2, 7, 12)), (10, (3, 6)), (7, (3,)), (6, ())):
        item = words(rng, n)
        items.append((len(items), " ".join(item)))
        rows.append((len(rows), " ".join(words(rng, 9) + ["other" if i in replaced else w for i, w in enumerate(item)]), None, None, None, None))
    found = leaks.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(5)}


def test_near_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:20] + 0.15 * rng.standard_normal((20, 16)), base[:3], base[:3] * 2]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id").sort_index()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert found["n_links"].loc[: len(vectors) - 1].tolist() == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert found["n_links"].loc[900:].tolist() == [0] * 5 and found["component"].loc[900:].tolist() == list(range(900, 905))


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 40)) if i % 2 else " | ".join(words(rng, 20)) + " !!!", i % 2) for i in range(300)] + [(999, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(table.where("doc_id < 200"), "doc_id", "text", "label")
    scored = table.where("doc_id >= 200").select("label", quality.score(F.col("text"), model).alias("score")).toPandas()
    assert scored["score"].between(0, 1).all()
    known = scored.dropna()
    assert ((known["score"] >= 0.5) == known["label"]).mean() > 0.95


def test_language_fuses_text_and_other_evidence(spark):
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, say("abcde") if i % 2 else say("vwxyz"), "xa" if i % 2 else "xb", "s", "", "") for i in range(200)]
    rows += [(900, say("abcde"), "xb", "s", "", ""), (901, "123 456", "xa", "s", "", ""), (902, None, "xa", "s", "", "")]
    found = {r["doc_id"]: r["language"] for r in language.identify_documents(spark.createDataFrame(rows, DOCS)).select("row.doc_id", "language").collect()}
    assert found == {i: "xa" if i % 2 else "xb" for i in range(200)} | {900: "xa", 901: None, 902: None}


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("<script>var a='<p>no</p>'</script>", ""),
        (
            "<body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies to improve the site for you.</div>"
            "<article><header><h1>A&nbsp;title</h1></header><p>First <b>bo</b>ld   line &amp; more.<p>Short.<aside>See also this.</aside></article>"
            "<section id=comments><p>Great article, I liked reading it very much indeed.</p></section><footer>&copy; us</footer>",
            "A title First bold line & more. Short.",
        ),
        ("<div><p>" + "A long paragraph of plain text. " * 6 + "</p><p>Yes</p><p>" + "Another long one of them. " * 6 + "</p></div>",
         ("A long paragraph of plain text. " * 6 + "Yes " + "Another long one of them. " * 6).strip()),
    ],
)
def test_main_text(page, text):
    assert main_text.extract(page) == text


STORY = "A story that is long enough to be the main text of its page, as it should be."


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content has-sidebar'><p>{STORY}</p></div>",
        f"<div class='no-sidebar'><article><p>{STORY}</p></article></div>",
        f"<div class='sidebar-left'><main><p>{STORY}</p></main></div>",
        f"<main><div id=sidebar-left><article><p>{STORY}</p></article><div class=site-footer><p>Find us in town.</p></div></div></main>",
        f"<div class=sidebar><article><p>Another story.</p></article></div><article><p>{STORY}</p></article>",
        f"<main><p>{STORY}</p><div class=comment-list><article><p>I liked it.</p></article></div></main>",
    ],
)
def test_main_text_within_named_wrappers(page):
    assert main_text.extract(page) == STORY


@pytest.mark.parametrize(
    "skipped",
    [
        "<svg class='icon'/>",
        "<svg><path d='M0'/><text>Logo</text></svg>",
        "<div><button>Share</div>",
        "<div><select><option>One<option>Two</div>",
        "<div><object data=x>No player</div>",
        "<div><svg><g>Logo</div>",
    ],
)
def test_main_text_after_skipped_elements(skipped):
    assert main_text.extract(f"<article>{skipped}<p>{STORY}</p></article>") == STORY


def test_cut_equals_brute_force():
    rng = random.Random(4)
    for _ in range(30):
        scores = [rng.uniform(-2, 2) for _ in range(7)]
        ties = [(a, b, rng.uniform(0, 2)) for a in range(7) for b in range(a) if rng.random() < 0.4]
        cost = lambda keep: sum(s for s, k in zip(scores, keep) if s > 0 and not k) - sum(s for s, k in zip(scores, keep) if s < 0 and k) + sum(c for a, b, c in ties if keep[a] != keep[b])
        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(main_text.source_side(scores, ties)) == pytest.approx(best)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (repeats.without_repeats(none), near_texts.near_groups(none), shards.assign_shards(none), site_lines.drop_site_lines(none),
                  leaks.find_leaks(none, items), near_vectors.near_vectors(vectors), language.identify_documents(none)):
        assert found.count() == 0
