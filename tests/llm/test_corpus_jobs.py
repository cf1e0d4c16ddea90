"""Mixing, near duplicates, archives, classifiers and the pipeline."""

import os
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from corpus import frame, odd_rows, rows, sentences
from pyspark.sql import functions as F

from encore.llm import language, learning, mixing, near_duplicates, quality, toxicity, warc


def test_mix_reaches_targets(spark):
    data = rows([t for k in range(60) for t in sentences(k, 1, 5 + 40 * (k % 9))]) + odd_rows()
    texts, pieces = mixing.mix_sources(frame(spark, data), block=64)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    found = texts.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    assert len(found) == len(data)
    total = sum(r.size for r in found)
    assert total == sum(len((r[1] or "").split()) for r in data)
    sources = {r.source_size: [0, r.target] for r in found}
    for r in found:
        assert r.taken <= 2 * r.size
        sources[r.source_size][0] += r.taken
    assert all(abs(words - target) <= 1 for words, target in sources.values())
    assert abs(sum(t for _, t in sources.values()) - 1.5 * total) < 1
    mixed = mixing.mix_documents(frame(spark, data), block=64)
    words = mixed.agg(F.sum("mix_words"), F.sum(mixing.count_words(F.col("text")))).first()
    assert words[0] == words[1] and abs(words[0] - 1.5 * total) <= 5


def test_mixed_texts_keep_their_lines_and_columns(spark):
    texts = ["\n".join(sentences(k, 30, 7)) for k in range(20)]
    table = frame(spark, rows(texts)).withColumn("taken", F.lit(1)).withColumn("mix_slot", F.lit("own"))
    whole = dict(enumerate(texts, 1))
    found = mixing.mix_documents(table, block=50, share=0.7).collect()
    assert found and all(whole[r.doc_id].startswith(r.text) for r in found) and any(r.text != whole[r.doc_id] for r in found)
    assert all(r.taken == 1 and isinstance(r.mix_slot, int) for r in found)
    assert mixing.mix_documents(table.limit(0)).count() == 0


def test_samples_take_stretches_of_long_texts(spark):
    table = spark.createDataFrame([(k, "ab" * 500 if k % 2 else "short", k % 2) for k in range(40)], "k long, text string, label int")
    sample = learning.labelled_sample(table, "k", "label", 5)
    found = learning.sampled_texts(table, sample, "k", "text", 400).collect()
    assert sorted((r.label, len(r.text), r.weight) for r in found) == [(0, 5, 4.0)] * 5 + [(1, 100, 4.0)] * 5


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    base = sentences(5, 12, 80)
    change = lambda t, step: " ".join("new" if k % step == 3 else w for k, w in enumerate(t.split()))
    data = rows([*base, *[change(t, s) for t in base[:6] for s in (50, 30, 17, 9)], base[0].upper()]) + odd_rows()[:7]
    sets, parent = {}, {}
    for r in data:
        w = (r[1] or "").lower().split()
        sets[r[0]] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        parent[r[0]] = r[0]
    def top(x):
        return x if parent[x] == x else top(parent[x])
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    found = near_duplicates.group_near_duplicates(frame(spark, data), shingle=size).collect()
    assert len(found) == len(data)
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id))


def test_parity_maps_never_differ_in_more_cells_than_the_sets():
    pick = np.random.default_rng(3)
    for size in (1, 50, 3000):
        shared, a, b = (pick.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) for n in (size, size // 5, size // 7 + 1))
        maps = [near_duplicates.parity_map(np.concatenate([shared, rest])) for rest in (a, b)]
        assert np.bitwise_count((maps[0] ^ maps[1]).view(np.uint64)).sum() <= len(a) + len(b)


def test_near_duplicates_of_a_table_equal_brute_force(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    words = {r.doc_id: (r.text or "").encode().lower().split() for r in documents.select("doc_id", "text").collect()}
    sets = {k: set(zip(w, w[1:])) if len(w) > 1 else set(w) for k, w in words.items()}
    places, group = {}, {k: k for k in sets}
    for k, found in sets.items():
        for shingle in found:
            places.setdefault(shingle, []).append(k)

    def top(k):
        return k if group[k] == k else top(group[k])

    for k, found in sets.items():
        shared = Counter(other for shingle in found for other in places[shingle] if other < k)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(found) + len(sets[other]) - n):
                a, b = sorted((top(k), top(other)))
                group[b] = a
    rows = near_duplicates.group_near_duplicates(documents, shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), top(k)) for k in sets}


def test_texts_with_scattered_changes_stay(spark):
    text = sentences(6, 1, 200, 5000)[0]
    changed = " ".join("new" + w if k % 20 == 9 else w for k, w in enumerate(text.split()))
    documents = frame(spark, rows([text, changed, text.upper()]))
    kept = corpus_pipeline.near_dedup(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert near_duplicates.drop_near_duplicates(documents, shingle=2).count() == 1


def test_archives_give_pages_back(spark, scratch):
    magic = warc.MAGIC
    fake = f"{magic}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    bodies = ["<p>é</p>" * 30, "short", "short", None, "", f"before {fake} after " * 3, "<p>é</p>" * 30, "x" * 200_000]
    pages = [(k, f"http://example.org/{k}é", b) for k, b in enumerate(bodies)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_archives(records.coalesce(2), f"{scratch}/archives")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == len(pages)
    for k, url, body in pages:
        got = found[f"<urn:page:{k}>"]
        again = k == 6
        assert got.url == url and got.record_type == ("revisit" if again else "response")
        assert bytes(got.payload).decode() == ("" if again else body or "")
        assert got.refers_to == ("<urn:page:0>" if again else None)


def test_classifiers_learn(spark):
    # Made-up texts: a few telling words mark toxic ones, symbols mark bad ones.
    texts, labels = [], []
    for k in range(600):
        words = sentences(k, 1, 70, 900)[0].split()
        toxic, good = int(k % 4 == 0), int(k % 5 != 0)
        if toxic:
            words[k % 60] = words[(k * 7) % 60] = ["abominable", "scoundrel"][k // 4 % 2]
        texts.append(" ".join(words if good else [f"{w}&&&" for w in words]))
        labels.append((k + 1, toxic, good))
    documents = frame(spark, rows(texts) + odd_rows())
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    train = known.where("doc_id % 3 != 0")
    held = lambda df: df.join(known, "doc_id").where("doc_id % 3 = 0")
    right = held(toxicity.score_toxicity(documents, train)).agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int")))
    assert right.first()[0] > 0.9
    judged = quality.judge_quality(documents, train)
    assert judged.count() == len(texts) + len(odd_rows())
    assert held(judged.drop("quality")).agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    none = known.limit(0)
    assert toxicity.score_toxicity(documents, none).where("score >= 0.5").count() == 0
    assert quality.judge_quality(documents, none).count() == documents.count()


def test_toxic_phrases_of_ordinary_words(spark):
    # Made-up texts: every word is as common in ordinary texts, only two phrases are not.
    texts, labels = [], []
    for k, text in enumerate(sentences(8, 1200, 70, 300)):
        words, toxic = text.split(), int(k % 4 == 0)
        for at in (k % 30, 35 + k % 30) if toxic else ():
            words[at : at + 3] = [["w11", "w22", "w33"], ["w44", "w55", "w66"]][k // 4 % 2]
        texts.append(" ".join(words))
        labels.append((k + 1, toxic))
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = toxicity.score_toxicity(frame(spark, rows(texts)), known.where("doc_id % 3 != 0"))
    held = scores.join(known, "doc_id").where("doc_id % 3 = 0")
    found = {r.toxic: r.share for r in held.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
    assert found[1] > 0.7 and found[0] < 0.1


def test_quality_counts():
    text = "a b c\na b c\n\n x# <y> é\na b c".encode()
    counts = quality.text_counts(text, quality.word_hashes(text))
    assert counts == (15, 3, 2, 9)
    assert quality.text_counts(None, quality.word_hashes(None)) == (0, 0, 0, 0)


def test_languages(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    odd = documents.limit(1).select(
        F.lit(-1).cast("long").alias("doc_id"), F.lit("12 ! ½ ²").alias("text"), "lang", "source", "n_chars"
    )
    found = language.identify_languages(documents.union(odd), documents.where("doc_id % 2 = 0"))
    test = found.join(documents, "doc_id").where("doc_id % 2 = 1 and text is not null and lang is not null")
    assert test.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("doc_id = -1").first().lang_pred == "und"
    unknown = language.identify_languages(documents, documents.limit(0))
    assert unknown.where("lang_pred != 'und'").count() == 0


def test_pipeline_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    mixed = corpus_pipeline.mixing(spark, docs, folder)
    assert docs.count() > 0.6 * count and mixed.count() > 0
