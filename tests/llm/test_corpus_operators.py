"""Source divergence and target resampling against plain versions over small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lectern.llm import source_divergence, target_resampling

DOCS = "doc_id long, text string, lang string, source string, value string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few words, with nulls, empty texts, repeated rows and a column named like a result's."""
    pick, rows = random.Random(3), []
    words = ["Ab", "ab", "é", "É", "x1y", "漢字", "the", "of", "ofen", "🎉", "l'eau", "B-c", "z"] + [f"w{chr(97 + i)}" for i in range(20)]
    for i in range(400):
        text = pick.choice([" ", "\n", ", "]).join(pick.choices(words, range(1, len(words) + 1), k=pick.randint(0, 60)))
        rows.append((i, text, pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "c", "é", None]), "x"))
    rows += [(900, None, "en", "a", "x"), (901, "", "xx", "only", "x"), (None, "the of " * 30, "en", "a", "x"), rows[5], rows[5],
             (902, "Z" * 20000, "en", "b", None)]
    return spark.createDataFrame(rows, DOCS).cache()


def plain_divergence(rows, least: int, most: int) -> set:
    count, held, groups = {}, {}, set()
    for row in rows:
        lang, source = row["lang"] or "", row["source"] or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(row["text"]))
        groups.add((lang, source))
        count.setdefault((lang, source), Counter()).update(terms)
        held.setdefault(lang, Counter()).update(set(terms))
    kept = {lang: sorted(t for t, n in terms.items() if n >= least) for lang, terms in held.items()}

    def shares(lang, counts):
        total = sum(counts[t] for t in kept[lang])
        return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}

    out = set()
    for lang, source in groups:
        p, found = shares(lang, count[lang, source]), {"pair": [], "term": []}
        for other in [s for of, s in groups if of == lang and s != source]:
            q = shares(lang, count[lang, other])
            found["pair"].append((-sum(abs(p[t] - q[t]) for t in p), other.encode(), other))
        q = shares(lang, sum((count[g] for g in groups if g[0] == lang), Counter()))
        found["term"] = [(q[t] - p[t], t.encode(), t) for t in p if count[lang, source][t] and p[t] > q[t]]
        for part, items in found.items():
            items = sorted(items)[:most if part == "term" else None]
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("least,most", [(30, 50), (1, 3), (10 ** 6, 50)])
def test_divergence_equals_comparing_all_terms(docs, monkeypatch, least, most):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    found = source_divergence.source_divergence(docs, least, most).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_divergence(docs.collect(), least, most)


def plain_resample(rows, target, percent: int) -> Counter:
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(run.encode()) % 10000 for run in runs)

    corpus, wanted = [buckets(r["text"]) for r in rows], sum((buckets(t)[1] for t in target), Counter())
    have = sum((b for _, b in corpus), Counter())
    scored = []
    for row, (n_words, found) in zip(rows, corpus):
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * (have.total() + 10000) / ((have[b] + 1) * (wanted.total() + 10000))))
                     for b, n in found.items())
        doc_id = row["doc_id"]
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((n_words < 20, -score, -1 if doc_id is None else doc_id, doc_id, found.total(), weight, score))
    able = sum(not row[0] for row in scored)
    return Counter((*row[3:], place if place <= able * percent // 100 else None) for place, row in enumerate(sorted(scored, key=lambda r: r[:3]), 1))


@pytest.mark.parametrize("percent,pivots", [(5, 64), (50, 2), (100, 5), (0, 64)])
def test_resampling_equals_sorting_all_scores(spark, docs, monkeypatch, percent, pivots):
    monkeypatch.setattr(target_resampling.key_at, "__defaults__", (pivots,))
    target = ["the of ab the", None, "", "漢字 é l'eau"]
    found = target_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert Counter(map(tuple, found.collect())) == plain_resample(docs.collect(), target, percent)


def test_empty_tables(spark, docs):
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
    assert target_resampling.resample(docs.limit(0), docs).count() == 0
    unlike = target_resampling.resample(docs, docs.limit(0))
    assert unlike.count() == docs.count()
