"""Spelling variants, byte-level tokens and interval search against brute force.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from test_text_operators import SCHEMA, SMALL_LETTERS, made_up_texts
from vintra.llm import byte_bpe, interval_search, jobs, packing, ranked_search, spelling


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["overture", "Overtüre", "aardvark", "ééééééé", "banister", "parallel", "ünderway"]
    slips = []
    for word in words:
        slips += [word] * 40
        for _ in range(12):
            i, letter = rng.randrange(len(word)), rng.choice("abrü")
            slips += 2 * [rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])]
    rng.shuffle(slips)
    long = "y" * 30_000 + " " + "y" * 29_999 + " "
    return dict(enumerate([*made_up_texts(), *(" ".join(slips[i::9]) for i in range(9)), long * 2, " " * 9000, "x" + "\n" * 700]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts, with further columns whose names the operators use themselves."""
    rows = [(i, t, None, None, len(t or ""), "k", "v") for i, t in texts.items()]
    return (spark.createDataFrame(rows, SCHEMA).withColumns({"word": F.lit("w"), "term": F.lit(1), "ids": F.lit(2)})
            .repartition(3).cache())


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def near_by_brute_force(counts):
    near, around = defaultdict(set), defaultdict(list)
    for word in counts:
        if len(word) > 1000:
            continue
        for i in range(len(word)):
            rest = word[:i] + word[i + 1:]
            if rest in counts:
                near[word].add(rest)
                near[rest].add(word)
            around[i, rest].append(word)
    for group in around.values():
        for word in group:
            near[word].update(w for w in group if w != word)
    long = [w for w in counts if len(w) > 1000]
    near.update({w: {v for v in long if v != w} for w in long})  # the two long words differ by one letter
    return near


def test_spelling_variants(documents, texts):
    counts = Counter(w.translate(SMALL_LETTERS) for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = near_by_brute_force(counts)
    forms = {}
    for word, n in counts.items():
        if near[word]:
            best = min(near[word], key=lambda w: (-counts[w], w))
            if counts[best] >= 10 * n:
                forms[word] = best
    assert len(forms) > 20
    got = {r["word"]: tuple(r) for r in spelling.spelling_variants(documents).collect()}
    assert got.keys() == counts.keys()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        assert got[word] == (word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word)))


def test_chains_of_forms_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(i, i - 1) for i in range(1, 14)] + [(20, 0)], "number bigint, form bigint")
    assert {tuple(r) for r in spelling.follow(links, 13).collect()} == {*((i, 0) for i in range(1, 14)), (20, 0)}


def test_no_spelling_variants_without_words(nothing):
    assert spelling.spelling_variants(nothing).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(nothing, times_more=1)


@pytest.fixture(scope="module")
def encoding():
    import tiktoken
    ranks = byte_bpe.load_vocabulary(byte_bpe.multilingual_ranks()).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_round_trip(documents, texts, encoding):
    ranks = byte_bpe.multilingual_ranks()
    rows = (documents.select("doc_id", byte_bpe.encode("text", ranks).alias("tokens"))
            .withColumn("back", byte_bpe.decode("tokens", ranks)).collect())
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["tokens"] == encoding.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()


def test_round_trip_digests(documents, nothing, texts, encoding):
    digests = byte_bpe.round_trip_digests("text", byte_bpe.multilingual_ranks()).alias("d")
    rows = documents.select("doc_id", digests).select("doc_id", "d.*").collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, of_ids, of_bytes in rows:
        text = texts[doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert n_tokens == len(ids)
        assert of_ids == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert of_bytes == hashlib.sha256(text.encode()).hexdigest()
    assert nothing.select(digests).collect() == []


def test_byte_bpe_on_odd_characters(encoding):
    rng = random.Random(3)
    vocabulary = byte_bpe.load_vocabulary(byte_bpe.multilingual_ranks())
    odd = "  \t\n'\x1c\x85\xa0 ​　aestvrlmd1٢.é日本́\U0001F600"
    made = ["".join(rng.choices(odd, k=rng.randint(0, 90))) for _ in range(2000)] + ["don't we'll 's", "\n's", "ab" * 900]
    ids, ends = vocabulary.encode(made)
    for i, text in enumerate(made):
        assert ids[ends[i]:ends[i + 1]].tolist() == encoding.encode_ordinary(text)


def test_byte_bpe_of_nothing(spark, nothing):
    ranks = byte_bpe.multilingual_ranks()
    assert nothing.select(byte_bpe.decode(byte_bpe.encode("text", ranks), ranks)).collect() == []
    row = spark.sql("SELECT CAST(NULL AS array<int>) AS ids").select(byte_bpe.decode("ids", ranks).alias("b")).first()
    assert bytes(row["b"]) == b""
    with pytest.raises(Exception, match="outside the vocabulary"):
        spark.sql("SELECT array(-1) AS ids").select(byte_bpe.decode("ids", ranks)).collect()


def best_by_brute_force(texts, queries, top):
    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL_LETTERS))

    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, words = len(counts), sum(sum(c.values()) for c in counts.values())
    having = Counter(t for c in counts.values() for t in c)
    out = set()
    for query_id, query in queries.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) for t in set(terms(query))}
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // words
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t]), i))
        best = sorted(s for s in scores if s[0] < 0)[:top]
        out |= {(query_id, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("shard_words", [150, ranked_search.SHARD_WORDS])
def test_interval_search(spark, documents, texts, monkeypatch, shard_words):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    queries = {i * 10: t for i, t in texts.items() if i % 3 == 0} | {5: "no such-term", 6: None}
    asked = spark.createDataFrame(list(queries.items()), "query_id bigint, text string")
    got = {tuple(r) for r in interval_search.search(documents, asked, 7).collect()}
    assert got == best_by_brute_force(texts, queries, 7)


def test_interval_search_in_several_passes(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(interval_search, "PASS_TERMS", 60)
    queries = {i: t for i, t in texts.items() if i % 6 == 0}
    asked = spark.createDataFrame(list(queries.items()), "query_id bigint, text string")
    assert {tuple(r) for r in interval_search.search(documents, asked, 3).collect()} == best_by_brute_force(texts, queries, 3)


def test_interval_search_without_rows(documents, nothing):
    queries = documents.withColumnRenamed("doc_id", "query_id")
    assert interval_search.search(nothing, queries).collect() == []
    assert interval_search.search(documents, nothing.withColumnRenamed("doc_id", "query_id")).collect() == []


def test_jobs_on_a_folder(spark, small_folder):
    tokens = jobs.encode_texts(spark, small_folder)
    assert tokens.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    documents = spark.read.parquet(os.path.join(small_folder, "documents.parquet"))
    texts_back = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("want"))
    assert tokens.join(texts_back, "doc_id").where("want = decoded_sha256").count() == documents.count()
    found = jobs.match_benchmark(spark, small_folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.where("rank = 1").count() == spark.read.parquet(os.path.join(small_folder, "benchmark.parquet")).count()


def test_quality_job_gives_its_verdict_before_further_counts(spark, small_folder):
    checked = jobs.check_quality(spark, small_folder)
    assert checked.columns[:8] == list(jobs.QUALITY_COLUMNS) and len(set(checked.columns)) == len(checked.columns)
    assert checked.where("kept AND (base_failed OR n_words < 50)").count() == 0


def test_packing_survives_long_white_space():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = "One " + " " * 1_000_000 + "\n two<|endoftext|>" + "\n" * 300 + "three"
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.load_encoder(packing.ranks_path())(text) == want
