"""Exact duplicates, ranked search and collocations against plain versions; all texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import collocations, copies, jobs, ranking

ODD = [None, "", " \n\t ", "Ab", "aB", "é É", "x " * 3000, "語é" * 400]
SCHEMA = "doc_id long, text string, lang string, source string, row string, key int, n string"


def table(spark, texts, ids=None, langs=None):
    """Rows with columns whose names clash with those that operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, g, "s", "r", 7, "z") for i, t, g in zip(ids, texts, langs)],
                                 SCHEMA).repartition(3)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_equal_texts_keep_the_largest_key(spark, counters):
    r = random.Random(3)
    texts = [*ODD, *["Hot text"] * 150, *[r.choice("abcdefgh") * r.randint(1, 5) for _ in range(250)]]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lowered(t)].append(i)
    rows = copies.exact_duplicates(table(spark, texts), counters=counters).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for row in rows:
        text = lowered(texts[row["doc_id"]])
        assert row["keep_id"] == max(groups[text]) and row["group_size"] == len(groups[text])
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
        assert bytes(row["digest"]) == sha256(text.encode()).digest()


def test_one_row_stays_where_keys_repeat_or_are_null(spark):
    docs = table(spark, ["a", "A", "a", "b", "B", None, ""], [5, 5, None, None, None, 1, 2])
    for counters in (1, 1000):
        rows = copies.exact_duplicates(docs, counters=counters).collect()
        kept = Counter((r["keep_id"], r["group_size"]) for r in rows if r["kept"])
        assert kept == {(5, 3): 1, (None, 2): 1, (2, 2): 1} and len(rows) == 7
    assert copies.exact_duplicates(docs.limit(0)).count() == 0


def test_frequent_digests_are_few_and_none_is_missed(spark):
    values = [bytes([i % 7]) for i in range(700)] + [i.to_bytes(3) for i in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(5)
    found = {bytes(r[0]) for r in copies.frequent_digests(rows, 25).collect()}
    assert found >= {bytes([i]) for i in range(7)} and len(found) <= 26


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(texts, items, k):
    terms = [TERM.findall(lowered(t)) for t in texts]
    docs, total = sum(map(bool, terms)), sum(map(len, terms))
    df = Counter(t for x in terms for t in set(x))
    out = {}
    for i, item in enumerate(items):
        scores = []
        for d, x in enumerate(terms):
            tf = Counter(x)
            m = 25 + 75 * len(x) * docs // total if x else 0
            s = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1)))
                    * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in TERM.findall(lowered(item)) if tf[t])
            scores.append((-s, d))
        out |= {(i, rank): (d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.mark.parametrize("block", [3, 5000])
def test_ranking_agrees_with_scores_of_all_documents(spark, block):
    r = random.Random(8)
    words = ["".join(r.choice("abcé") for _ in range(r.randint(1, 4))) for _ in range(80)]
    texts = [r.choice(" -").join(r.choices(words[:r.choice([5, 80])], k=r.randint(0, 40))) for _ in range(400)]
    texts += [*ODD, *texts[:30]]
    items = [" ".join(r.choices(words, k=r.randint(1, 12))) for _ in range(10)] + ["", None, "zzz", "Ab ab É"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id int, text string, rank int")
    found = ranking.rank_documents(table(spark, texts), rows, k=7, block=block).collect()
    assert {(x["item_id"], x["rank"]): (x["doc_id"], x["score"]) for x in found} == plain_ranking(texts, items, 7)
    assert len(found) == len(plain_ranking(texts, items, 7))


def test_ranking_of_empty_tables_and_null_keys(spark):
    docs = table(spark, ["apple pie", "pear", None], [None, 4, 5])
    items = spark.createDataFrame([(1, "apple")], "item_id int, text string")
    assert [tuple(r)[:3] for r in ranking.rank_documents(docs, items).collect()] == [(1, 1, None)]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0


def plain_collocations(texts, langs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(" ".join(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if a >= least and " " in p}
        rows = []
        for p, a in able.items():
            if any(f" {p} " in f" {q} " and b >= a and q != p for q, b in able.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((-score, -a, p.encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("coded", [0, 4, 1000])
def test_collocations_agree_with_counts_of_all_phrases(spark, coded):
    r = random.Random(6)
    words = ["a", "b", "ab", "ab\x01", "é", "C", "a-b", "語"]
    fixed = ["New York City Hall", "ab\x01 a", "x y z u v w"]
    texts = [" ".join(r.choice(fixed) if r.random() < 0.2 else r.choice(words) + r.choice(["", "", ".", "\n", " \t"])
                      for _ in range(r.randint(0, 30))) for _ in range(300)] + ODD
    langs = [r.choice(["en", "de", None]) for _ in texts]
    found = collocations.collocations(table(spark, texts, langs=langs), least=9, top=60, coded=coded)
    assert sorted(map(tuple, found.collect())) == plain_collocations(texts, langs, 9, 60)


def test_many_words_have_distinct_codes():
    codes = collocations.short_codes([("en", b"%d" % i) for i in range(70000)])["en"]
    assert len(set(codes.values())) == 70000 and max(map(len, codes.values())) == 4
    grid, others = collocations.unit_grid([codes[b"5"] + codes[b"69999"], b".:a.b\t" + codes[b"300"]], 3)
    assert len(set(grid[:, :2].flat)) == 4 and grid[:, 2].tolist() == [-1, -1] and len(others) == 1


def test_words_of_a_long_text_are_counted_across_blocks(spark, monkeypatch):
    text = "one two three four five " * 500
    blocks = collocations.byte_blocks
    monkeypatch.setattr(collocations, "byte_blocks", lambda data: blocks(data, 40))
    docs = table(spark, [text, " " * 500])
    found = collocations.collocations(docs, least=400).collect()
    assert sorted(map(tuple, found)) == plain_collocations([text], ["en"], 400, 2000)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_jobs_return_their_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    rows = jobs.exact_duplicates(spark, root)
    assert rows.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and rows.count() == n
    assert rows.filter("kept").agg(F.sum("group_size")).first()[0] == n
    best = jobs.benchmark_sources(spark, root)
    assert dict(best.dtypes) | {"item_id": ""} == {"item_id": "", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert best.groupBy("item_id").count().agg(F.max("count")).first()[0] == 10
    phrases = jobs.phrase_collocations(spark, root)
    assert phrases.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
