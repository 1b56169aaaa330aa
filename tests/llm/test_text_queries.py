"""Queries over whole tables against plain Python, and rows that are easy to get wrong."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from market_mart.llm import byte_pairs, language, leaks, main_text, near_vectors, queries, site_lines
from market_mart.sources.tables import read_table

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, SMALL, "documents").select("doc_id", "text").collect()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_document_tokens_equal_the_library(spark, texts):
    codec: tiktoken.Encoding = byte_pairs.encoding(queries.rank_path(), byte_pairs.SPLIT_PATTERN)
    found = {r["doc_id"]: tuple(r) for r in queries.document_tokens(spark, SMALL).collect()}
    for key, text in texts.items():
        ids = codec.encode_ordinary(text)
        assert found[key] == (key, len(ids), sha256(" ".join(map(str, ids)).encode()), sha256(text.encode()))


def test_documents_without_repeats_equal_brute_force(spark, texts):
    found = {r["doc_id"]: tuple(r) for r in queries.documents_without_repeats(spark, SMALL).collect()}
    first = {}
    for key, text in sorted(texts.items()):
        data = text.encode()
        covered = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], key) < key:
                covered[i : i + 50] = True
        spans = int((np.diff(np.concatenate([[0], covered])) > 0).sum())
        kept = np.frombuffer(data, np.uint8)[~covered[:-1]].tobytes()
        assert found[key] == (key, len(data), int(covered.sum()), spans, sha256(kept))


def test_document_shards_hold_equal_counts(spark, texts):
    found = queries.document_shards(spark, SMALL).toPandas().set_index("doc_id")
    assert sorted(found.index) == sorted(texts) and set(found["law"]) == {"rows"}
    counts = found.groupby("shard").size()
    assert list(counts.index) == list(range(8)) and counts.max() - counts.min() <= 1
    for key, text in texts.items():
        assert (found["size"][key], found["text_crc32"][key]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


def test_document_quality_on_held_out_labels(spark, texts):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id", "left").toPandas()
    assert (found["held_out"] == [zlib.crc32(str(k).encode()) % 5 == 0 for k in found["doc_id"]]).all()
    assert found["score"].between(0, 1).all() and (found["predicted"] == (found["score"] >= 0.3)).all()
    known = found[found["held_out"] & found["quality"].notna()]
    assert (known["predicted"] == known["quality"]).mean() > 0.9


def test_languages_of_texts_that_the_model_has_not_seen(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").where("lang is not null")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    names, model = language.fit(docs.where(~unseen), "doc_id", "text", "lang")
    found = language.identify(docs.where(unseen), names, model, F.col("text")).select("row.lang", "language").toPandas().dropna()
    assert len(found) > 100 and (found["lang"] == found["language"]).mean() > 0.95


def test_languages_that_begin_alike_or_are_too_rare_to_model(spark):
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, say("abcde") if i % 2 else say("vwxyz"), "fi" if i % 2 else "fil") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names, model = language.fit(table, "doc_id", "text", "lang")
    odd = [(1, "mnopq", "fil-PH"), (2, "mnopq", "FI"), (3, say("abcde"), "tlh"), (4, "12", "tlh"), (5, None, None)]
    asked = spark.createDataFrame(odd, table.schema)
    found = language.identify(asked, names, model, F.col("text"), declared=F.col("lang")).select("row.doc_id", "language").collect()
    assert {r["doc_id"]: r["language"] for r in found} == {1: "fil", 2: "fi", 3: "tlh", 4: None, 5: None}


def test_lines_are_compared_without_outer_white_space(spark):
    ends = ["", " ", "\t", "\r", "\xa0"]
    rows = [(i, f"menu{ends[i % 5]}\nstory {i}", "a") for i in range(10)]
    found = site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.5)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: f"story {i}" for i in range(10)}


def test_leaking_texts_go_and_their_ids_stay(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, f"so {item} it is", "a"), (None, "clean", "b"), (7, item, "c"), (7, "clean too", "d"), (8, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaked string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r["leaked"] for r in leaks.drop_leaking_texts(docs, items).collect()} == {"b", "d", "e"}
    assert {r["leaked"] for r in leaks.drop_leaks(docs, leaks.find_leaks(docs, items)).collect()} == {"e"}


def test_pipeline_stages_take_clashing_columns_and_empty_tables(spark):
    names = ["again", "extra", "leaked", "key", "group", "row", "language"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    rng = random.Random(5)
    story = " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(30))
    rows = [(1, story, "en", "s", 1, *names), (1, story, "en", "s", 1, *names), (2, story, "en", "s", 1, *names), (3, "another text", "en", None, 1, *names)]
    for table, left in ((rows, {1, 3}), ([], set())):
        docs = spark.createDataFrame(table, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, SMALL)
            assert docs.columns == [f.split()[0] for f in schema.split(", ")]
        tokens = corpus_pipeline.STAGES[-1][1](spark, docs, SMALL).collect()
        assert {r["doc_id"] for r in tokens} == left and len(tokens) == len(left) and all(r["exact"] for r in tokens)


@pytest.mark.parametrize("name", ["language identification", "near-duplicate removal", "tokenization"])
def test_pipeline_stages_run_alone_send_small_batches(spark, name):
    for setting in corpus_pipeline.BATCHES:
        spark.conf.unset(setting)
    docs = read_table(spark, SMALL, "documents").limit(5)
    dict(corpus_pipeline.STAGES)[name](spark, docs, SMALL)
    assert {setting: spark.conf.get(setting) for setting in corpus_pipeline.BATCHES} == corpus_pipeline.BATCHES


def test_cosines_are_computed_for_few_pairs_and_miss_no_link(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((700, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal((700, 64))
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.905 * base + np.sqrt(1 - 0.905**2) * aside
    counted = near_vectors.colliding(base, near, near_vectors.collisions_needed(0.9))
    assert np.diag(counted).mean() > 0.99 and counted.mean() < 0.02
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert (found["n_links"] == 1).mean() > 0.99 and found["n_links"].max() == 1


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div class='post'><h1>Tea</h1><p>Boil water.</p><ul><li>Add tea</li><li>Wait</li></ul></div>", "Tea Boil water. Add tea Wait"),
        ("<nav><a href=/>Home</a></nav><h1>Open</h1><table><tr><td>Mon<td>9-5</table><footer>Us</footer>", "Open Mon 9-5"),
        ("<p title='a > b'>One</p><p title=\"a>Two</p>", "One Two"),
        ("<p>One</p><p class='cut", "One"),
    ],
)
def test_main_text_of_short_blocks_and_open_quotes(page, text):
    assert main_text.extract(page) == text


@pytest.mark.parametrize("part", ['<a b="', "<a b=\">x<i c='", "<a", "<!", "</p "])
def test_main_text_takes_time_in_proportion_to_broken_markup(part):
    start = time.process_time()
    main_text.extract(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5
