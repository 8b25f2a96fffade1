"""The text operators against brute force, on small tables with odd rows.

All texts are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from vintra.llm import (line_crf, line_dedup, ngram_join, packing, page_text, quality_rules, ranked_search,
                        repeated_text, source_mix, token_counts)
from vintra.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, keeper string, key string"
SMALL_LETTERS = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
WHITE = " \t\n\x0b\x0c\r"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeßé日", k=rng.randint(1, 6))) for _ in range(300)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))

    base = prose(220)
    texts = [None, "", " \n\t ", "one", "One two", "a" * 700, "ab " * 200, "\n".join(["The same long line of text"] * 4),
             base, base, base.upper(), base + " tail"]
    for edits in (1, 2, 4, 8, 12, 16, 24):
        changed = base.split(" ")
        for i in rng.sample(range(len(changed)), edits):
            changed[i] = "edit"
        texts.append(" ".join(changed))
    shared = prose(40).replace("\n", " ")
    texts += [f"{prose(30)}\n{shared}\n{prose(rng.randint(1, 60))}" for _ in range(12)]
    texts += [f"{prose(5)}\n  The SAME long line of text \t\n{i}" for i in range(3)]
    texts += [prose(rng.randint(1, 400)) for _ in range(20)] + ["x\x00y <s> </s> ▁▁ 𝄞  <|endoftext|> tail"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 3))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts, with further columns whose names the operators use themselves."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "k", "v") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_text_counts(documents, texts):
    got = by_id(quality_rules.apply_rules(documents, []))
    for i, text in texts.items():
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        check = got[i]["quality_check"]
        assert (check["n_words"], check["word_chars"], check["n_dup_lines"], check["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert check["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_rules_learn_what_marks_bad_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        rows.append((i, " ".join(rng.choice("abcdefgh") * rng.randint(2, 9) + "$$$" * bad for _ in range(80)), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    rules = quality_rules.learn_rules(table.drop("quality"), table.drop("text"))
    assert rules
    kept = by_id(quality_rules.apply_rules(table, rules))
    assert all(kept[i]["quality_check"]["rule"] > 0 if not good else kept[i]["quality_check"]["rule"] == 0
               for i, _, good in rows)
    assert quality_rules.learn_rules(table.drop("quality"), table.drop("text").limit(0)) == []


def test_shared_lines_stay_in_one_document(documents, texts):
    holders = defaultdict(set)

    def key(line):
        return line.strip(WHITE).translate(SMALL_LETTERS)

    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(line_dedup.dedup_lines(documents))
    dropped = 0
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        assert (got[i]["text"] or "") == "\n".join(kept)
        assert tuple(got[i]["line_check"]) == (len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 10


def check_repeats(documents, texts):
    seen, got, total = set(), by_id(repeated_text.remove_repeats(documents)), 0
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = np.zeros(len(data), dtype=bool)
        for place in range(len(data) - 99):
            window = data[place:place + 100]
            covered[place:place + 100] |= window in seen
            seen.add(window)
        assert got[i]["repeats"]["kept"] == np.frombuffer(data, np.uint8)[~covered].tobytes()
        assert sum(s["end"] - s["start"] for s in got[i]["repeats"]["removed"]) == covered.sum()
        total += covered.sum()
    return total


def test_repeated_text(documents, texts):
    assert check_repeats(documents, texts) > 5000


def test_common_phrase_is_split(spark, monkeypatch):
    rng, phrase, most = random.Random(8), "A phrase that many of the documents hold, between other words.", []

    def noise(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    around = [(noise(60), noise(60)) for _ in range(5)]
    texts = {i: noise(rng.randint(50, 90)) + phrase + noise(rng.randint(50, 90)) for i in range(150)}
    texts |= {i: noise(i % 7) + around[i % 5][0] + phrase + around[i % 3][1] + noise(i % 9) for i in range(150, 180)}
    texts |= {i: "z" * i for i in range(180, 230)}
    index = repeated_text.repeats_in_passages

    def watched(documents, differing):
        most.extend(r["count"] for r in differing.where("doc_id < 180").groupBy("anchor").count().collect())
        return index(documents, differing)

    monkeypatch.setattr(repeated_text, "INDEX_ROWS", 20)
    monkeypatch.setattr(repeated_text, "repeats_in_passages", watched)
    assert check_repeats(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), texts) > 3000
    assert max(most) <= 20


def test_suffixes_are_sorted():
    data = np.frombuffer(b"abracadabra" * 30 + b"aaaaaaaaaaaaaaaaaaaa\xff", dtype=np.uint8)
    order = repeated_text.suffix_order(data)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data.tobytes()[i:])


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates(documents, texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = words_of((text or "").translate(SMALL_LETTERS))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} - {()}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if component[a] > component[b] and both and 100 * both >= percent * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True
    got = by_id(ngram_join.near_duplicates(documents, n, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets) - 3


def test_one_row_of_each_document_is_kept(spark):
    text = " ".join(f"word{i}" for i in range(60))
    near = text.replace("word30 word31", "two others")  # 50 of 62 runs of five words are in both, 54 of 62 of three
    rows = [(1, near), (2, text), (2, text), (3, "Another text"), (3, "Another text"), (3, "Its second text"), (None, "None")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter(map(tuple, corpus_pipeline.keep_one_of_each(spark, docs, "").collect()))
    assert kept == Counter({(2, text), (3, "Another text"), (3, "Its second text"), (None, "None")})


def test_shared_lines_outlive_the_removal_of_near_copies(spark):
    text, shared = "\n".join(f"word{i} and word{i + 1}" for i in range(40)), "A sentence that many documents share."
    rows = [(1, text), (2, f"Something else\n{shared}"), (3, f"{shared}\nMore"), (4, f"{text}\n{shared}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    left = corpus_pipeline.drop_shared_lines(spark, docs, "")
    left = by_id(corpus_pipeline.keep_one_of_each(spark, left, ""))
    assert set(left) == {2, 3, 4}
    assert [i for i, r in left.items() if shared in r["text"]] == [4]


def test_sets_that_may_link_share_a_part():
    rng = np.random.default_rng(3)
    for size in (9, 10, 11, 19, 20, 40, 150, 700, 2500):
        for _ in range(30):
            first = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            changed = int(rng.integers(0, size // 19 + 1))
            sets = [np.unique(first), np.unique(np.append(first[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)))]
            both = len(np.intersect1d(*sets))
            if 100 * both < 90 * (sum(map(len, sets)) - both):
                continue
            keys = []
            for own in sets:
                sizes = np.array([len(own)])
                band = np.searchsorted(ngram_join.BANDS, sizes)
                keys.append({k for b in {int(band[0]), int(np.searchsorted(ngram_join.BANDS, 10 * sizes[0] // 9))}
                             for k in ngram_join.part_keys(own, sizes, np.array([b]))[0].tolist()})
            assert keys[0] & keys[1]


def test_components(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(200, 7), (7, 300), (5, 5)]
    got = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert got == {**{i: 10 for i in range(11, 61)}, 200: 7, 300: 7}


def test_mix_reaches_targets(documents, texts):
    parts, slots, sources = source_mix.plan_mix(documents, block_words=8, shard_slots=50)
    got = by_id(source_mix.taken_words(parts, sources))
    assert len(got) == len(texts) and sources.names == ["s0", "s1", "s2", "s3", None]
    assert all(r["size"] == len(words_of(texts[i])) and r["taken"] <= 3 * r["size"] for i, r in got.items())
    for name, target in zip(sources.names, sources.targets):
        taken = sum(r["taken"] for i, r in got.items() if (None if i % 7 == 0 else f"s{i % 4}") == name)
        assert abs(taken - target) <= 16
    assert abs(sources.targets.sum() - sum(r["size"] for r in got.values())) < 1e-6
    again, _, _ = source_mix.plan_mix(documents.repartition(2), block_words=8, shard_slots=50)
    assert by_id(source_mix.taken_words(again, sources)) == got
    mixed = source_mix.mix_documents(documents, block_words=8, shard_slots=50)
    assert mixed.columns == documents.columns
    words = Counter()
    for row in mixed.collect():
        assert row["text"] in texts[row["doc_id"]]
        words[row["doc_id"]] += len(words_of(row["text"]))
    assert words == Counter({i: r["taken"] for i, r in got.items() if r["taken"]})


def test_mix_does_not_broadcast_its_slots(documents):
    parts, _, _ = source_mix.plan_mix(documents, block_words=8, shard_slots=50)
    plan = parts._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "BroadcastHashJoin" in line and "LeftOuter" in line]


def test_mix_counts_every_row_without_words(spark):
    rows = [(1, "", "s"), (1, "", "s"), (None, None, "s"), (None, " ", "s"), (2, "some words", "s")]
    parts, _, sources = source_mix.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert source_mix.taken_words(parts, sources).count() == len(rows)


def test_targets_share_what_is_over():
    targets = source_mix.target_words(np.array([10, 100, 1000, 0]), np.array([1.0, 2.0, 3.0, 1.0]))
    assert targets.tolist() == [30, 300, 780, 0]


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 64, 1000):
        every = np.arange(size)
        assert sorted(source_mix.permuted(every, np.full(size, size), np.full(size, 9)).tolist()) == every.tolist()


def test_packing_round_trip(documents, texts):
    encode = packing.load_encoder(packing.ranks_path())
    pieces = packing.token_pieces(documents, packing.ranks_path(), capacity=64, keep_ids=True)
    rows = packing.pack(pieces, capacity=64).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: [x for _, part in sorted(own.items()) for x in part] for i, own in ids.items()} == {
        i: [*encode(t or ""), 0] for i, t in texts.items()}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 64) + 1


def test_token_ids_and_counts_equal_the_libraries(spark, documents, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.load_encoder(packing.ranks_path())
    assert all(encode(t or "") == library.encode(t or "", add_special_tokens=False).ids for t in texts.values())
    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.model_path())
    got = by_id(documents.select("doc_id", token_counts.token_count("text", token_counts.model_path()).alias("n")))
    assert {i: r["n"] for i, r in got.items()} == {i: len(model.encode(t or "")) for i, t in texts.items()}


@pytest.mark.parametrize("broadcast_bytes", [ranked_search.BROADCAST_BYTES, 0])
def test_search_finds_the_best(spark, documents, texts, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(ranked_search, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 3)
    terms = {i: Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").translate(SMALL_LETTERS)))
             for i, t in texts.items()}
    n, mean = len(texts), sum(sum(c.values()) for c in terms.values()) / len(texts)
    have = Counter(w for c in terms.values() for w in c)
    found = defaultdict(list)
    for r in ranked_search.search(documents, documents.where("doc_id % 5 = 0"), top=4).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["doc_id"], round(r["score"], 4)))
    for q in (i for i in texts if i % 5 == 0):
        weights = {w: k * math.log(1 + (n - have[w] + 0.5) / (have[w] + 0.5)) for w, k in terms[q].items()}
        scores = []
        for i, own in terms.items():
            norm = 1.2 * (0.25 + 0.75 * sum(own.values()) / mean)
            score = sum(weights[w] * k * 2.2 / (k + norm) for w, k in own.items() if w in weights)
            scores += [(-round(score, 6), i)] * (score > 0)
        assert found[q] == [(i, round(-s, 4)) for s, i in sorted(scores)[:4]]


def test_search_starts_from_the_best_of_earlier_shards(spark, documents, monkeypatch):
    def found():
        rows = ranked_search.search(documents.repartition(12), queries, top=2).orderBy("query_id", "rank").collect()
        return [(r["query_id"], r["rank"], r["doc_id"], round(r["score"], 5)) for r in rows]

    queries, made, search_shards = documents.where("doc_id % 5 = 0"), [], ranked_search.search_shards
    whole = found()
    monkeypatch.setattr(ranked_search, "WIDER", 3)
    monkeypatch.setattr(ranked_search, "search_shards", lambda *given: made.append(search_shards(*given)) or made[-1])
    assert found() == whole
    rows = [m.count() for m in made]  # 12 shards could give 12 times as many rows as are wanted
    assert len(rows) == 3 and sum(rows) < 6 * len(whole)


def test_line_model_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        good = i % 3 > 0
        lines = [" ".join(rng.choice(["plain", "words", "here", "again", "more"]) + "" if good or rng.random() < 0.3
                          else "#&%" for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(1, 9))]
        rows.append((i, "\n".join(lines), int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = line_crf.fit_line_model(table.drop("quality"), table.drop("text").where("doc_id % 5 <> 0"))
    held_out = table.where("doc_id % 5 = 0").select("quality", line_crf.quality_score("text", model).alias("s")).collect()
    assert sum((r["s"] >= 0.3) == r["quality"] for r in held_out) >= 0.95 * len(held_out)


def test_lines_for_fitting_are_bounded(spark):
    # made-up documents of 1 to 40 lines, and one with far too many
    sizes = {i: i % 40 + 1 for i in range(200)} | {200: 5000}
    documents = spark.createDataFrame([(i, "\n".join(["a line"] * n)) for i, n in sizes.items()] + [(201, None)],
                                      "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(202)], "doc_id bigint, quality int")
    assert line_crf.fitting_sample(documents, labels).count() == 202
    some = [r["doc_id"] for r in line_crf.fitting_sample(documents, labels, max_lines=1000).collect()]
    assert 200 not in some
    assert 900 < sum(sizes.get(i, 1) for i in some) <= 1000


def test_line_probabilities_equal_enumeration():
    rng = np.random.default_rng(0)
    features, owner = rng.normal(size=(7, 2)), np.array([0, 0, 0, 0, 1, 2, 2])
    model = line_crf.LineModel(np.array([0.7, -1.1]), np.array([0.9, 0.4]))
    got = model.line_probabilities(features, owner)
    evidence = features @ model.weights
    for doc in range(3):
        lines = np.flatnonzero(owner == doc)
        total, good = 0.0, np.zeros(len(lines))
        for code in range(2 ** len(lines)):
            label = np.array([code >> k & 1 for k in range(len(lines))])
            pairs = list(zip(label, label[1:]))
            weight = math.exp(label @ evidence[lines] + 0.9 * pairs.count((1, 1)) + 0.4 * pairs.count((0, 0)))
            total, good = total + weight, good + weight * label
        assert np.allclose(got[lines], good / total)


PAGE = """<!DOCTYPE html><title>No</title><script>var a = "</p><p>no";</script><body class=home>
<header><h1>Site name</h1></header><nav><ul><li><a href="/x">Menu</a><li><a href='/y'>More</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h2>A &amp; B</h2><p>First  <b>bo</b>ld
paragraph of text.<p>Ok.<div class="ad">Buy this now</div><p>Last &eacute; words, with a <a href=z>link</a> in it.</p>
<section id="comments"><p>A reader says that this is a long and friendly comment.</p></section></article>
<aside>Other stories</aside><form><label>Mail</label></form><footer>&copy; 2020 <p>Imprint</footer>"""


def test_page_text(spark):
    rows = [(0, PAGE), (1, None), (2, ""), (3, "<p>Plain words without a frame, and enough of them to be a text."), (4, "<a<b>< <!--")]
    got = {r["page_id"]: r["t"] for r in spark.createDataFrame(rows, "page_id bigint, html string").select(
        "page_id", page_text.extract_text("html").alias("t")).collect()}
    assert got[0] == "A & B\nFirst bold paragraph of text.\nOk.\nLast é words, with a link in it."
    assert got[1] == got[2] == ""
    assert got[3] == "Plain words without a frame, and enough of them to be a text."


def test_page_text_with_names_around_the_article():
    body = PAGE.replace("<body class=home>", '<body class="has-sidebar widget"><div class="page with-header sidebar"><svg w="1"/>')
    assert page_text.main_text(body) == page_text.main_text(PAGE) != ""


def test_minimum_cut_equals_enumeration():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 7)
        capacities = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 6)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(content):
            return (sum(c for i, c in enumerate(capacities) if c > 0 and i not in content)
                    - sum(c for i, c in enumerate(capacities) if c < 0 and i in content)
                    + sum(w for a, b, w in edges if (a in content) != (b in content)))
        best = min(cost({i for i in range(n) if code >> i & 1}) for code in range(2 ** n))
        assert cost(page_text.content_side(capacities, edges)) == best


def test_empty_tables(spark, nothing):
    assert quality_rules.apply_rules(nothing, []).count() == 0
    assert line_dedup.dedup_lines(nothing).count() == 0
    assert repeated_text.remove_repeats(nothing).count() == 0
    assert ngram_join.near_duplicates(nothing).count() == 0
    assert source_mix.mix_documents(nothing).count() == 0
    assert packing.pack(packing.token_pieces(nothing, packing.ranks_path())).count() == 0
    assert ranked_search.search(nothing, nothing).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = "Some words that stand here more than once in the table of documents. " * 3
    table = spark.createDataFrame([(None, text), (None, None), (1, text), (1, text), (2, text)], "doc_id bigint, text string"
                                  ).selectExpr("*", "'s' AS source")
    assert line_dedup.dedup_lines(table).count() == 5
    assert repeated_text.remove_repeats(table).count() == 5
    assert ngram_join.near_duplicates(table).count() == 5
    assert packing.pack(packing.token_pieces(table, packing.ranks_path())).count() == 5
    assert source_mix.mix_documents(table).count() > 0
    assert ranked_search.search(table, table).where("doc_id IS NULL").count() == 0


WORDS = "some words of running text " * 8


def test_page_text_without_spaces_or_article():
    text = "".join(chr(0x3042 + i * 7 % 80) for i in range(150))  # made up: a Japanese paragraph
    page = f"<nav><a href=x>ホーム</a></nav><div><h1>見出し</h1><p>{text}</p></div><footer>会社</footer>"
    assert page_text.main_text(page) == f"見出し\n{text}"


def test_page_text_keeps_links_inside_an_article():
    links = [f"Source {i}" for i in range(8)]
    items = "".join(f"<li><a href=/{i}>{link}</a></li>" for i, link in enumerate(links))
    page = f"<nav><ul>{items}</ul></nav><article><h1>Title</h1><p>{WORDS}</p><ul>{items}</ul></article>"
    assert page_text.main_text(page) == "\n".join(["Title", WORDS.strip(), *links])


def test_page_text_keeps_a_heading_beside_a_notice():
    for page in (f"<div><h2>Results</h2><p class=notice>We use cookies here.</p><p>{WORDS}</p></div>",
                 f"<article><p class=notice>We use cookies here.</p><h2>Results</h2><p>{WORDS}</p></article>"):
        assert page_text.main_text(page) == f"Results\n{WORDS.strip()}"
