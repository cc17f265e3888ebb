"""The corpus operators against brute-force versions and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark import SparkContext

from signalframe.llm import mixing, neighbours, pseudonyms, quality, quotations, repeats, scoring, simhash, tokens
from signalframe.session import new_job_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ra", "so") for b in ("ba", "den", "for", "gul", "him")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


#: Empty, null, short, repeated, long and odd texts, with a column whose name clashes with those of results.
TEXTS = [None, "", " \n", "one", "two words", prose(1, 80), prose(1, 80), prose(1, 79) + " end", prose(2, 3000),
         "tabs\tand other  spaces\n\nÉcole 日本", "a" * 700, prose(3, 60) + prose(1, 80) + prose(4, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string, score int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_tokens_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = tokens.write_tokens(docs, new_job_dir(spark, "tokens"), path, block_docs=3)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = sorted(tuple(r) for r in tokens.read_tokens(spark, table).collect())
    for row, i in zip(got, sorted([*range(len(TEXTS)), 5]), strict=True):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0]
        assert row == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        assert tokens.read_document(spark, table, i) == ids
    assert tokens.read_document(spark, table, 999) is None
    assert tokens.read_document(spark.newSession(), table, 4) == tokens.read_document(spark, table, 4)  # the folder is enough
    assert tokens.tokenize(none, path).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 8)))]
    rows += [(300, rows[7][1]), (301, None), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, [None] * 8), (305, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 300")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    matrix = np.array([r[1] for r in rows[:301]], np.float32).astype(float)
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    assert got.keys() == {*range(0, 301, 50)}
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        assert found == np.lexsort((np.arange(301), -scores.round(12)))[:5].tolist()


def test_scores(spark, docs, none):
    model, counts = scoring.train_text_model(docs)
    known = Counter(w for t in [*TEXTS, TEXTS[5]] for w in scoring.words_of((t or "").encode()))
    total = sum(known.values())
    unseen = spark.createDataFrame([(50, prose(7, 40) + " neverseen")], "doc_id long, text string")
    for r in scoring.score_texts(docs.select("doc_id", "text").union(unseen), model, counts).collect():
        words = scoring.words_of((TEXTS[r["doc_id"]] or "").encode() if r["doc_id"] < 50 else (prose(7, 40) + " neverseen").encode())
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in known for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words))
        assert math.isfinite(r["score"]) and r["score"] < 0
    assert scoring.score_texts(none, model, counts).count() == 0
    scoring.train_text_model(none)


def test_first_weights_are_fitted_on_all_texts_and_words(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(scoring.Mixer, "fit", lambda mixer, counts: fitted.append(int(counts.sum())))
    texts = [f"{prose(i, 20)} only{i}" for i in range(300)]
    codes = scoring.train_text_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))[0].codes
    tokens = codes.read([t.encode() for t in texts])
    words = {w for t in texts for w in t.split()}
    assert fitted == [len(codes.decisions(tokens.numbers, tokens.starts)[0]), 8 * sum(len(w) + 1 for w in words)]


def test_training_takes_back_what_it_sent_to_workers(spark, docs, monkeypatch):
    """Each worker keeps a copy on its disk until then."""
    sent, send = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda context, value: sent.append(send(context, value)) or sent[-1])
    scoring.train_text_model(docs)
    assert len(sent) == 3
    for broadcast in sent:
        with pytest.raises(FileNotFoundError):
            broadcast.value


def test_packed_counts_are_small_and_read_back():
    counts = np.append(np.random.default_rng(1).poisson(0.4, 1 << 17), [256, 70_000, 2 ** 31 - 1]).astype(np.int32)
    packed = scoring._packed(counts)
    assert scoring._unpacked(packed).tolist() == counts.tolist()
    assert len(packed) < 0.8 * len(zstandard.compress(counts.tobytes(), level=1))


def test_words_are_read_like_plain_splitting():
    texts = [(t or "").encode() for t in TEXTS] + [b" lead", b"a\x0bb\x0cc\r", b"\x1cone\x85word"]
    known = [b"ka", *sorted({w for t in texts for w in scoring.words_of(t)})[::2]]
    found = scoring.Codes(known, np.arange(len(known), 0, -1), 5).read(texts)
    words = [w for t in texts for w in scoring.words_of(t)]
    assert found.words(np.arange(len(words))) == words
    assert found.numbers.tolist() == [known.index(w) + 1 if w in known else 0 for w in words]
    assert found.starts.tolist() == np.cumsum([0, *(len(scoring.words_of(t)) for t in texts)])[:-1].tolist()


def test_held_out_text_is_told_better_than_by_word_frequency(spark):
    """Two made-up languages with words of their own: the model has to notice which one a text is in."""
    def text(seed: int, n: int) -> str:
        rng = random.Random(seed)
        words = [w + ("x" if seed % 2 else "y") for w in WORDS]
        return " ".join(rng.choices(words, range(1, len(words) + 1), k=n))

    train = spark.createDataFrame([(i, text(i, 200)) for i in range(300)], "doc_id long, text string")
    new = spark.createDataFrame([(i, text(i, 150)) for i in range(1000, 1040)], "doc_id long, text string")
    model, counts = scoring.train_text_model(train)
    scores = {r["doc_id"]: r["score"] for r in scoring.score_texts(new, model, counts).collect()}
    dealt = scoring.train_text_model(train.repartition(7))
    again = {r["doc_id"]: r["score"] for r in scoring.score_texts(new.repartition(5), *dealt).collect()}
    assert all(again[i] == pytest.approx(s, rel=1e-9) for i, s in scores.items())
    base = {r["doc_id"]: r["base_score"] for r in scoring.score_texts(new, model, counts).collect()}
    assert sum(scores.values()) > 0.9 * sum(base.values()) and all(scores[i] > base[i] for i in scores)


def test_code_is_a_probability():
    """The answers that lead to all words, the escape included, use up exactly the whole probability."""
    codes = scoring.Codes([b"a", b"b", b"c", b"d"], np.array([9, 4, 2, 1]), 3)
    assert sum(0.5 ** codes.paths[1]) == 1


def test_conversations(spark):
    messages = spark.createDataFrame([
        (1, "user", "How are you?\nFine weather."), (2, "guest", "> How are you?\n> Fine weather.\nWell, thanks."),
        (3, "user", ">> How are you?\n> Well, thanks.\n\nGood."), (4, "guest", "> nobody wrote this\nHello"), (5, None, None), (None, "x", "y"),
    ], "message_id long, role string, text string")
    got = {r["message_id"]: (r["conversation_id"], r["depth"], r["reply_to"], r["text"]) for r in quotations.rebuild_conversations(messages).collect()}
    assert got == {1: (1, 0, None, "How are you?\nFine weather."), 2: (1, 1, 1, "Well, thanks."), 3: (1, 2, 2, "Good."),
                   4: (4, 0, None, "Hello"), 5: (5, 0, None, "")}


def test_an_answer_given_twice_stays_in_its_conversation(spark):
    # These messages are made up.
    messages = spark.createDataFrame([
        (1, "Is it Monday?"), (2, "> Is it Monday?\nYes, that is right."), (3, "Is it raining?"), (4, "> Is it raining?\nYes, that is right."),
        (5, ">> Is it raining?\n> Yes, that is right.\nA pity."), (6, "> A pity.\nIndeed."),
    ], "message_id long, text string")
    assert {tuple(r) for r in quotations.link_replies(messages).collect()} == {(2, 1), (4, 3), (5, 4), (6, 5)}


def test_repeats(docs, none):
    texts = [(i, (TEXTS[i] or "").encode()) for i in [*range(len(TEXTS)), 5]]
    seen = Counter(t[s:s + 200] for _, t in texts for s in range(len(t) - 199))
    want = []
    for i, text in texts:
        gone = {b for s in range(len(text) - 199) if seen[text[s:s + 200]] > 1 for b in range(s, s + 200)}
        want.append((i, hashlib.sha256(bytes(c for b, c in enumerate(text) if b not in gone)).hexdigest()))
    got = [(r["doc_id"], hashlib.sha256(r["kept"]).hexdigest()) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicates(docs, none):
    def bits(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in enumerate(TEXTS)}
    first = {i: i for i in prints}
    for _ in prints:
        first = {i: min(first[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = simhash.near_duplicates(docs).collect()
    assert sorted(got) == sorted((i, f"{prints[i]:016x}", first[i]) for i in [*prints, 5])
    assert simhash.keep_first(docs).count() == len(set(first.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_close_links_in_long_postings(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(3)
    prints = list({sum(1 << b for b in rng.sample(range(40), 3)) for _ in range(120)})
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "bits long")).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        top = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                top[a] = top[b] = min(top[a], top[b])
        return top

    assert groups(links) == groups([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])


def test_mix(docs, none):
    rows = mixing.mix(docs).collect()
    by_source = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in by_source.values()) == pytest.approx(sum(s for s, _ in by_source.values()))
    for source, (size, target) in by_source.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == round(target) <= 3 * size
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    assert mixing.mix(none).count() == 0


def test_pseudonyms(spark):
    # Every address, number and token here is made up.
    texts = ["a.b7@example.com and a.b7@example.com", "4111 1111 1111 1111", "4111 1111 1111 1112", "1984-02-29", "2023-02-30", "10.2.3.4", None, "", "no 12"]
    got = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()
    assert [r["n_replaced"] for r in got] == [2, 1, 0, 1, 0, 1, 0, 0, 0]
    left, right = got[0]["text"].split(" and ")
    assert left == right != "a.b7@example.com"
    digits = [int(c) for c in got[1]["text"] if c.isdigit()]
    assert sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0 and len(got[1]["text"]) == 19
    assert all(got[i]["text"] == texts[i] for i in (2, 4, 6, 7, 8))


def test_numbers_beside_others_are_replaced(spark):
    # Every number here is made up.
    card = "4111 1111 1111 1111"
    texts = [card, f"{card} 12/27", f"12 {card}", "4111111111111111 123", f"{card} 5500000000000004", f"{card} 555-123-4567",
             "+44 20 7946 0958", "+15551234567", "555 123 4567", "4111 1111 1111 1112 12/27"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()
    got = [r["text"] for r in rows]
    assert [r["n_replaced"] for r in rows] == [1, 1, 1, 1, 2, 2, 1, 1, 1, 0]
    assert got[1] == f"{got[0]} 12/27" and got[2] == f"12 {got[0]}" and got[3] == got[0].replace(" ", "") + " 123"
    assert got[4].startswith(got[0]) and got[5].startswith(got[0])
    assert got[6].startswith("+44 ") and got[7].startswith("+1") and got[9] == texts[9]


def test_quality(spark, none):
    rows = [(i, prose(i, 60) if i % 2 else "!! ".join(prose(i, 60).upper().split()), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, quality int")
    model = quality.train_quality(docs.select("doc_id", "text"), docs.where("doc_id < 150").select("doc_id", "quality"))
    got = {r["doc_id"]: r for r in quality.score_quality(docs, model).collect()}
    assert all(got[i]["predicted"] == i % 2 for i in range(150, 200)) and 0 <= got[999]["score"] <= 1
    blank = quality.train_quality(none, docs.select("doc_id", "quality").where("false"))
    assert {r["score"] for r in quality.score_quality(docs, blank).collect()} == {0.5}
