"""Encoding, languages, quality, toxicity and language-model scores of small made-up texts."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import byte_bpe, language_id, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, held_out string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and long texts, repeated rows, a null id and columns named like results."""
    texts = [None, "", "  \n", "12 34", "the the the", "é ü 漢字 🎉", "word " * 20_000, "a" * 50_000, "The End.", "The End."]
    rows = [(i, t, None, None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "en", "s", 5, "x", "y")], DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in two made-up languages; every seventh text is bad, every fifth insulting."""
    pick, rows = random.Random(7), []
    for i in range(400):
        parts = ["ka", "lo", "mi", "ne", "su"] if i % 2 else ["thr", "ond", "ish", "erg", "unt"]
        words = ["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(60)]
        if i % 5 == 0:
            words[10:13] = ["scoundrel"] * 3
        text = " ".join(words) + "."
        rows.append((i, "!! ".join(words).upper() if i % 7 == 0 else text, "aa" if i % 2 else "bb",
                     int(i % 7 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_encoding_equals_merging_by_rank(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = byte_bpe.SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    plain = tiktoken.Encoding("plain", pat_str=pattern, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in enumerate(ranks)})
    encoder, pick = byte_bpe.TextEncoder(ranks), random.Random(1)
    for _ in range(3000):
        letters = pick.choice(["ab", "thernd ", "\n \t.", "=-*'s", "é漢🎉 a1", "\x1c\x85\xa0 a　"])
        text = "".join(pick.choices(letters, k=pick.randint(0, 40)))
        assert encoder.encode(text).tolist() == plain.encode_ordinary(text), repr(text)


def test_encoding_round_trip(spark, odd_docs, ranks):
    encode, decode = byte_bpe.encoder(spark, ranks), byte_bpe.decoder(spark, ranks)
    rows = odd_docs.withColumn("back", decode(encode("text")).cast("string")).collect()
    assert len(rows) == 12 and all(r["back"] == (r["text"] or "") for r in rows)


def test_languages(corpus, odd_docs):
    found = language_id.identify_languages(corpus).join(corpus.select("doc_id", "lang"), "doc_id").collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["held_out"])
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(odd_docs).collect()}
    assert {odd[i] for i in range(4)} == {"und"}


def test_languages_of_very_short_texts(spark):
    """Made-up texts of two made-up languages that share no short word."""
    words = {"aa": ["si", "o", "kalo", "字"], "zz": ["no", "a", "the", "漢"]}
    rows = [(i, " ".join(random.Random(i).sample(words[lang] * 3, 12)), lang) for i in range(60) for lang in [["aa", "zz"][i % 2]]]
    short = [(100 + i, text, None) for i, text in enumerate(["no", "a", "the", "漢", "A\n", "si", "o", "字"])]
    found = language_id.identify_languages(spark.createDataFrame(rows + short, "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert [found[100 + i] for i in range(8)] == ["zz"] * 5 + ["aa"] * 3


def test_no_language_known(spark, odd_docs):
    found = language_id.identify_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r["lang_pred"], r["score"]) for r in found.collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(corpus, odd_docs):
    found = quality.score_quality(corpus, corpus.select("doc_id", "quality")).join(corpus.select("doc_id", "quality"), "doc_id")
    held = [r for r in found.collect() if r["held_out"]]
    assert held and np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95
    odd = quality.score_quality(odd_docs, corpus.select("doc_id", "quality")).collect()
    assert len(odd) == 12 and all(0 <= r["score"] <= 1 for r in odd)


def test_toxicity_of_held_out_texts(corpus, odd_docs):
    labels = corpus.select("doc_id", "toxic")
    found = toxicity.score_toxicity(corpus, labels).join(labels, "doc_id").collect()
    assert all(r["predicted"] == r["toxic"] for r in found if r["held_out"])
    assert all(len(r["examples"]) > 0 for r in found if r["predicted"])
    odd = toxicity.score_toxicity(odd_docs, labels.limit(0)).collect()
    assert len(odd) == 12 and all(0 <= r["score"] <= 1 for r in odd)


def test_a_rare_insult_counts(spark):
    """Made-up texts: most toxic ones share an insult, four have another that no clean text has."""
    pick, rows = random.Random(11), []
    for i in range(600):
        words = ["".join(pick.choices(["ka", "lo", "mi", "ne", "su"], k=5)) for _ in range(20)]
        insult = "blackguard" if i in (5, 105, 205, 305, 405) else "scoundrel" if i % 5 == 1 else None
        rows.append((i, " ".join(words + [insult] * 3 if insult else words), int(insult is not None)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.load_index(toxicity.fit_examples(docs, docs.where("doc_id != 5"), folds=1000, held=999))
    rare, clean = index.score([rows[5][1], rows[7][1]])
    assert rare[0] >= 0.7 and {105, 205, 305, 405} <= set(rare[2]) and clean[0] < 0.3


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 4)
    pick, terms = random.Random(3), [f"t{i}" for i in range(12)]
    examples = [Counter({t: pick.randint(1, 3) for t in pick.sample(terms, pick.randint(0, 4))}) for _ in range(500)]
    index = toxicity.ExampleIndex.build(np.arange(500), np.arange(500) % 2.0, *toxicity.code_terms(examples))
    gain = dict(zip(terms, index.gain[index.look_up(toxicity.code_terms([Counter(terms)])[1])]))

    def vector(counts):
        x = np.array([(1 + math.log(counts[t])) * gain[t] if counts[t] else 0.0 for t in terms])
        return x / max(np.linalg.norm(x), 1e-12)

    plain = np.array([vector(e) for e in examples])
    for _ in range(50):
        query = Counter({t: pick.randint(1, 3) for t in pick.sample(terms, 3)})
        _, codes, times = toxicity.code_terms([query])
        every = np.sort(plain @ vector(query))[::-1][:15]
        places, cosines = index.nearest([(index.look_up(codes), times)], 15)[0]
        assert np.allclose(cosines, every[every > 0]) and np.allclose(plain[places] @ vector(query), cosines)


def test_tasks_do_not_copy_the_examples(corpus):
    path = toxicity.fit_examples(corpus, corpus.select("doc_id", "toxic"))
    tracemalloc.start()
    index = toxicity.load_index(path)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    arrays = [a for field in vars(index).values() for a in (field if isinstance(field, list) else [field]) if isinstance(a, np.ndarray)]
    assert len(index.ids) > 200 and most < sum(a.nbytes for a in arrays) / 4
