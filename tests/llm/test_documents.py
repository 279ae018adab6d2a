"""Document operators against brute force on small rows made up by the tests."""

import json
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridgeline.llm import bpe, credentials, jobs, langid, lines, mixing, simhash, substrings, unigram
from ridgeline.llm.words import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "one two", "a  b c\n\nÜber\x0bdos", "x " * 3000, "é語" * 500]
SCHEMA = "doc_id long, text string, source string, row string, size int, score string"


def table(spark, texts, ids=None, sources=None):
    """Rows with columns whose names clash with those that operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, s, "r", 7, "z") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up_texts(n, seed=1):
    """Texts of few words with copies, small changes and shared passages."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(60)]
    passages = [" ".join(r.choices(words, k=r.randint(10, 60))) for _ in range(12)]
    out = []
    for _ in range(n):
        parts = [r.choice(passages)[r.randint(0, 9):] if r.random() < 0.5
                 else " ".join(r.choices(words, k=r.randint(0, 30))) for _ in range(r.randint(0, 6))]
        out.append(r.choice("\n ").join(parts))
        if out and r.random() < 0.2:
            out[-1] = r.choice(out).replace("b", r.choice("bB"), 1)
    return [*out, "ab" * 200, "abc" * 40, "a" * 130, *ODD]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_agrees_with_the_tokenizer_itself(spark, tokenizer):
    from tokenizers import Tokenizer
    theirs = Tokenizer.from_file(tokenizer)
    r = random.Random(4)
    texts = ["".join(r.choice(" \n\ta'sé1½.　<|") for _ in range(40)) for _ in range(300)]
    texts += [*ODD, "a <|endoftext|> b<|endoftext|>", "we'll  see\r\n ok ", "z" * 3000]
    ids = bpe.encode_documents(table(spark, texts), tokenizer)
    for row in bpe.decode_documents(ids, tokenizer).collect():
        text = texts[row["doc_id"]] or ""
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["token_bytes"], "<u4").tolist() == expected
        assert row["n_tokens"] == len(expected)
        assert row["decoded"] == theirs.decode(expected, skip_special_tokens=False) == text
        assert row["score"] == "z"


@pytest.mark.parametrize("fallback", [False, True])
def test_unigram_counts_agree_with_a_full_viterbi(spark, fallback):
    from tokenizers import Tokenizer, models
    r = random.Random(2)
    pieces = {"".join(r.choice("ab▁") if i else r.choice("▁ab") for i in range(r.randint(1, 4)))
              for _ in range(40)} | {"a", "b", "▁"}
    pieces = {p: float(-r.randint(1, 9)) for p in sorted(pieces) if not re.search("[^▁]▁", p)}
    extra = [(f"<0x{b:02X}>", 0.0) for b in range(256)] if fallback else []
    theirs = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items(), *extra], 0, fallback))
    texts = ["".join(r.choice("aab  é") for _ in range(r.randint(1, 25))) for _ in range(300)] + ODD
    found = unigram.token_counts(table(spark, texts), pieces, byte_fallback=fallback)
    if fallback:  # bytes carry scores of their own there, so only the number of bytes is checked
        counter = unigram.Counter(pieces)
        assert counter.count("é")[1] == 2 and counter.count("éa語")[1] == 6
    for row in found.collect():
        text = texts[row["doc_id"]]
        if not text:
            assert row["n_tokens"] == 0
        elif not fallback:
            assert row["n_tokens"] == len(theirs.encode("▁" + text.replace(" ", "▁")).ids)


def plain_expected(word, scores):
    """Expected piece counts from a list of all segmentations."""
    def ways(rest):
        if not rest:
            yield ()
        for k in range(1, len(rest) + 1):
            if rest[:k] in scores:
                yield from ((rest[:k], *w) for w in ways(rest[k:]))
    chances = {w: np.exp(sum(scores[p] for p in w)) for w in ways(word)}
    out = Counter()
    for w, p in chances.items():
        for piece in w:
            out[piece] += p / sum(chances.values())
    return out


def test_piece_probabilities_are_learned_from_all_segmentations(spark):
    pieces = ["▁", "a", "b", "ab", "▁a", "▁ab", "ba", "▁▁"]
    texts = ["ab ab  ba", "aab b", "abab", "", None, "b   a"]
    scores = dict.fromkeys(pieces, -np.log(len(pieces)))
    for _ in range(3):
        n = Counter(dict.fromkeys(pieces, 0.0))
        for t in filter(None, texts):
            n.update(plain_expected("▁" + t.replace(" ", "▁"), scores))
        n = {p: max(x, 0.5) for p, x in n.items()}
        scores = {p: np.log(x / sum(n.values())) for p, x in n.items()}
    assert unigram.learn_scores(table(spark, texts), pieces, rounds=3) == pytest.approx(scores, abs=1e-4)
    long = unigram.Pieces(pieces).expected(["ab" * 3000], np.ones(1), np.full(len(pieces), -9.0))
    assert np.isfinite(long).all() and long @ [len(p) for p in pieces] == pytest.approx(6000)


def test_common_words_are_one_token(spark, tmp_path):
    r = random.Random(5)
    words = "the of and that with from this have which would".split()
    texts = [" ".join(r.choices(words, k=50)) for _ in range(40)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert {x["n_tokens"] for x in jobs.unigram_counts(spark, str(tmp_path)).collect()} == {50}


def plain_fingerprint(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_the_components_of_all_close_pairs(spark):
    texts = made_up_texts(250)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts), 3, 8).collect()}
    prints = [plain_fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 8 and group[j] > group[i]:
                    group[j], changed = group[i], True
    assert len(set(group)) < len(set(prints))
    for i, (p, g) in enumerate(zip(prints, group)):
        assert rows[i]["fingerprint"] % (1 << 64) == p and rows[i]["component_id"] == g


def plain_removal(texts):
    """Kept bytes and spans by a set of all strings seen so far."""
    seen, out = set(), {}
    for key, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        out[key] = (bytes(b for b, g in zip(data, gone) if not g),
                    [m.span() for m in re.finditer(b"\1+", bytes(gone))])
    return out


@pytest.mark.parametrize("spread", [0, 5000, substrings.SPREAD_BYTES])
def test_repeated_substrings_agree_with_a_set_of_all_strings(spark, spread):
    texts = made_up_texts(300, seed=9)
    expected = plain_removal(enumerate(texts))
    assert any(spans for _, spans in expected.values())
    for row in substrings.remove_repeats(table(spark, texts), spread=spread).collect():
        kept, spans = expected[row["doc_id"]]
        assert (bytes(row["kept"]), [tuple(s) for s in row["removed"]]) == (kept, spans)


def test_repeated_substrings_treat_equal_rows_as_one_document(spark):
    text = "".join(random.Random(0).choices("abcdef ", k=300))
    rows = substrings.remove_repeats(table(spark, [text, text, text], [5, 5, None])).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in rows) == [(0, 300), (5, 0), (5, 0)]


def test_unique_texts_stay_where_keys_are_null(spark):
    r = random.Random(11)
    texts = ["".join(r.choices("abcdefgh ", k=250)) for _ in range(3000)]
    rows = substrings.remove_repeats(table(spark, texts, [None] * len(texts)))
    assert rows.filter(F.size("removed") > 0).count() == 0


def test_different_texts_with_one_polynomial_hash_stay(spark):
    """Polynomial hashes modulo a power of two agree on a Thue-Morse word and its complement."""
    bits = [bin(i).count("1") % 2 for i in range(1 << 12)]
    around = "".join(random.Random(3).choices("cdefgh", k=200))
    texts = [around + "".join("ab"[b ^ flip] for b in bits) + around for flip in (0, 1)]
    expected = plain_removal(enumerate(texts))
    for row in substrings.remove_repeats(table(spark, texts)).collect():
        assert bytes(row["kept"]) == expected[row["doc_id"]][0]


def test_draws_agree_between_runs_where_keys_repeat(spark):
    texts = [" ".join("w" * (i % 9 + 1) for _ in range(i % 13 + 1)) + str(i) for i in range(200)]

    def taken(parts):
        docs = table(spark, texts, [i % 3 or None for i in range(200)]).repartition(parts)
        drawn = mixing.draw_mixture(docs, word_count(F.col("text")), F.lit(1.0))
        return sorted(map(str, drawn.collect()))
    assert taken(2) == taken(7)


def test_number_signs_are_no_letters(spark):
    docs = table(spark, ["½ ² ①", "ab cd", None])
    model = langid.fit(docs.withColumn("lang", F.lit("en")))
    assert {r["doc_id"]: r["lang_pred"] for r in langid.predict(docs, model).collect()} == {0: "und", 1: "en", 2: "und"}


def test_repeated_token_starts_are_searched_in_linear_time():
    text = "-eyJ" * 250_000  # made up: the start of a web token over and over
    start = time.process_time()
    assert not credentials.KNOWN_FORMAT.search(text)
    assert time.process_time() - start < 5


def plain_quality(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    rows = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(rows) - len(set(rows)), len(covered))


def test_line_quality_counts_and_boilerplate(spark):
    r = random.Random(7)
    body = [" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(90)) for _ in range(40)]
    footer = " ".join("".join(r.choices("ijklmnop", k=7)) for _ in range(120))
    texts = [b + "\n" + (footer if i < 30 else f"ending {i}") for i, b in enumerate(body)]
    texts += [t + "#|\n" + t for t in made_up_texts(30) if t] + ODD
    found = lines.quality_rules(table(spark, texts), least=20, share=0.02).collect()
    assert len(found) == len(texts)
    for row in found:
        i = row["doc_id"]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words")) == plain_quality(texts[i])
        assert row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])
        if i < 40:
            assert row["kept"] == (i >= 30) and len(row["removed_lines"]) == (i < 30)
    text = spark.createDataFrame([("Page 12\nbody\n page 7 ",)], "t string")
    cut = lines.without_lines(F.col("t"), F.array(lines.line_hash(F.lit("page 99"))))
    assert text.select(cut).first()[0] == "body"


def test_lines_in_many_documents_go_from_hosts_of_any_size(spark):
    ends = ["footer of all"] * 60 + ["seldom seen"] * 25 + [f"own {chr(97 + i % 26) * (i + 1)}" for i in range(915)]
    small = ["seldom seen"] * 25 + ["own"] * 5
    docs = table(spark, [*ends, *small], sources=["large"] * len(ends) + ["small"] * len(small))
    removed = {r["doc_id"] for r in lines.quality_rules(docs, least=20, share=0.1, many=50).collect()
               if r["removed_lines"]}
    assert removed == {*range(60), *range(1000, 1025)}


def plain_targets(sizes, weights, total, most):
    """Shares by weight; what is above a limit is shared again until nothing is."""
    target = dict.fromkeys(sizes, 0.0)
    free, left = set(sizes), total
    while free:
        per = left / sum(weights[s] for s in free)
        full = {s for s in free if per * weights[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else per * weights[s]
            left -= target[s] if full else 0
        free = free - full if full else set()
    return target


def test_mixture_meets_its_targets_and_deals_even_shards(spark):
    r = random.Random(6)
    sources = [r.choice(["a", "b", "b", "b", "c", None, ""]) for _ in range(600)]
    texts = [" ".join("w" for _ in range(r.randint(0, 40))) for _ in sources]
    weight = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("place") % 3 + 1).cast("int"))

    def draw():
        return mixing.draw_mixture(table(spark, texts, sources=sources), word_count(F.col("text")),
                                   weight, shards=4).orderBy("doc_id").collect()

    rows = draw()
    assert rows == draw() and len(rows) == len(texts)
    order = sorted(set(sources), key=lambda s: (s is None, s or ""))
    sizes = {s: sum(x["size"] for x in rows if sources[x["doc_id"]] == s) for s in order}
    target = plain_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)},
                           1.5 * sum(sizes.values()), 2.0)
    for s in order:
        own = [x for x in rows if sources[x["doc_id"]] == s]
        assert own[0]["target"] == pytest.approx(target[s]) and own[0]["source_size"] == sizes[s]
        assert abs(sum(d["taken"] for x in own for d in x["draws"]) - target[s]) <= 1
    assert all(sum(d["taken"] for d in x["draws"]) <= 2 * x["size"] for x in rows)
    shards = Counter(d["shard"] for x in rows for d in x["draws"])
    assert sorted(shards) == [0, 1, 2, 3] and max(shards.values()) < 1.3 * min(shards.values())


def test_language_model_learns_from_labels_alone(spark):
    r = random.Random(8)
    kinds = {"aa": "lorem dolo sita amen", "bb": "zug weck ßig trüb", "cc": "que ció ños lla"}
    made = [(k, " ".join(r.choices(v.split(), k=30))) for k, v in kinds.items() for _ in range(80)]
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(made)],
                                 "doc_id long, text string, lang string")
    model = langid.fit(docs.filter(~langid.held_out()), shards=2)
    asked = docs.unionByName(table(spark, [None, "", "12 34!"], [1000, 1001, 1002])
                             .select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    rows = langid.predict(asked, model).withColumn("held", langid.held_out()).collect()
    assert all(x["lang_pred"] == x["lang"] and 0.5 < x["score"] <= 1 for x in rows if x["doc_id"] < 1000)
    assert any(x["held"] for x in rows)
    assert {(x["lang_pred"], x["score"]) for x in rows if x["doc_id"] >= 1000} == {("und", 0.0)}
    assert langid.fit(docs.limit(0)).predict("lorem") == ("und", 0.0)


def test_language_model_knows_rare_languages(spark):
    made = [("aa", "lorem dolo sita amen")] * 1200 + [("bb", "zug weck ßig trüb")] * 12
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(made)],
                                 "doc_id long, text string, lang string")
    model = langid.fit(docs, train_rows=40)
    assert model.languages == ["aa", "bb"] and model.predict("weck zug trüb")[0] == "bb"


def test_secrets_are_found_and_redacted(spark, tokenizer):
    # All credentials here are made up for the test.
    r = random.Random(3)
    secrets = ["".join(r.choice("0123456789abcdef") for _ in range(24)) for _ in range(60)]
    texts = [f"we wrote password={s} and went on" if i % 2 else f'set token = "{s}" here'
             for i, s in enumerate(secrets)]
    clean = [f"write to bob.{i}@mail{i}.example.com or call 40418949746{i:05d} now" for i in range(60)]
    docs = table(spark, [*texts, *clean, *ODD])
    found = credentials.scan(docs, tokenizer)
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    out = docs.join(spans, "doc_id", "left").select(
        "doc_id", credentials.redacted(F.col("text"), F.col("spans")).alias("text"))
    for row in out.collect():
        i = row["doc_id"]
        expected = texts[i].replace(secrets[i], "[secret]") if i < 60 else [*clean, *ODD][i - 60]
        assert row["text"] == expected


def test_secrets_of_any_form_are_found_and_look_alikes_are_not(spark, tokenizer):
    # All credentials here are made up for the test.
    token = "ghp_" + "a1B2c3D4e5F6" * 3
    secrets = {"password=Summer2024": "Summer2024", "db_password = Pa$$w0rd-2024, he said": "Pa$$w0rd-2024",
               'passwd: "correct horse"': "correct horse", "login?password=hunter&user=bob": "hunter",
               f"clone https://{token}@github.com/org/repo": token,
               "use postgres://user:S3cretPassw0rd@host/db now": "S3cretPassw0rd"}
    r = random.Random(2)
    digits = ["".join(r.choices("0123456789abcdef", k=40)) for _ in range(40)]
    clean = [f"see commit {d} of the tree" for d in digits]
    clean += [f"row {d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:32]} is gone" for d in digits]
    clean += [f"at https://example.org/a{i}/page-{i}/index.html today" for i in range(40)]
    clean += ["password=None", "password=${DB_PASSWORD}", "http://host:8080/x?mail=a@b.com"]
    texts = [*secrets, *clean]
    found = {i: [] for i in range(len(texts))}
    for row in credentials.scan(table(spark, texts), tokenizer).collect():
        found[row["doc_id"]].append(texts[row["doc_id"]][row["start"]:row["start"] + row["length"]])
    assert list(found.values()) == [*[[s] for s in secrets.values()], *[[] for _ in clean]]


def test_empty_tables_give_empty_results(spark, tokenizer):
    docs = table(spark, ["x"]).limit(0)
    weight = F.lit(1.0)
    for out in (simhash.near_duplicates(docs, 3, 3), substrings.remove_repeats(docs),
                lines.quality_rules(docs), credentials.scan(docs, tokenizer),
                mixing.draw_mixture(docs, word_count(F.col("text")), weight),
                bpe.encode_documents(docs, tokenizer)):
        assert out.count() == 0


def test_vocabulary_of_another_kind_is_refused(tokenizer):
    spec = json.load(open(tokenizer, encoding="utf-8"))
    spec["pre_tokenizer"] = None
    with pytest.raises(ValueError):
        bpe.Vocabulary(json.dumps(spec))
