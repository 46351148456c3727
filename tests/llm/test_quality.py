"""Quality rules, quality scores and languages: brute-force counts and held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrace.llm import language_id, quality_classifier, quality_rules


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_loops(spark, odd_docs, no_docs):
    chance = random.Random(4)
    texts = ["".join(chance.choices(["a ", "b ", "c\n", "# ", "d\t", " "], k=chance.randint(0, 80))) for _ in range(150)]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), allowMissingColumns=True)
    rows = quality_rules.measured(docs).collect()
    assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text) for r in rows)
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == docs.count() and all(not (r.kept and r.base_failed) for r in judged)
    assert quality_rules.judge(no_docs).count() == 0


def test_bounds_follow_the_source(spark):
    chance = random.Random(6)

    def text(symbols: int) -> str:
        return " ".join(chance.choices(["plain", "words", "of", "many", "kinds"], k=60) + ["#" * 3] * symbols)

    rows = [(i, "en", source, text(n)) for source, n in (("prose", 0), ("code", 20)) for i in range(150)]
    rows += [(900, "en", "prose", text(20)), (901, "en", "code", text(20)), (902, "en", "rare", text(0))]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string"), prior_docs=20).where("doc_id >= 900").collect()}
    assert kept == {900: False, 901: True, 902: True}


def test_bounds_move_steadily_as_a_source_grows(spark):
    """A source of long words among shorter ones: its bound rises with every text it has, in small steps."""
    usual = [("en", "usual", 0.0, 0.0, 0.0, 4.0 + i % 5 / 10) for i in range(400)]
    tops = []
    for count in (1, 20, 90, 99, 100, 110, 2000):
        own = [("en", "own", 0.0, 0.0, 0.0, 9.0 + i % 5 / 10) for i in range(count)]
        measures = spark.createDataFrame(usual + own, "lang string, source string, symbol_share double, dup_line_share double, repeat_share double, word_length double")
        tops.append(quality_rules.fences(measures, reach=3.0, prior_docs=100).where("source = 'own'").first().word_length_to)
    assert tops == sorted(tops) and tops[0] < 7 and tops[-1] > 10
    assert tops[4] - tops[3] < 0.1


def test_repeats_are_judged_by_what_is_usual(spark):
    chance = random.Random(7)

    def text(repeated: int) -> str:
        words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(400 - repeated)]
        return " ".join(words + words[:repeated])

    rows = [(i, lang, "web", text(n)) for lang, n in (("aa", 8), ("bb", 40), ("cc", 0)) for i in range(60)]
    rows += [(900, "aa", "web", text(50)), (901, "bb", "web", text(50)), (902, "aa", "web", text(10))]
    kept = {(r.doc_id, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()}
    assert kept == {(i, True) for i in range(60)} | {(900, False), (901, True), (902, True)}


def test_isotonic_shares_rise():
    at, share = quality_classifier.isotonic(np.arange(5.0), np.array([0, 3, 1, 4, 4.0]), np.full(5, 4.0))
    assert share.tolist() == [0, 0.5, 1] and at.tolist() == [0, 1.5, 3.5]


def test_quality_of_held_out_texts(spark, odd_docs, no_docs):
    chance = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        good = i % 2
        words = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 8))) for _ in range(chance.randint(20, 90))]
        rows.append((i + 100, " ".join(words) + "." if good else "!! ".join(words).upper()))
        labels.append((i + 100, good))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, labels[0], (None, 1), (5000, None)], "doc_id long, quality int")
    found = quality_classifier.scored(docs.unionByName(odd_docs.select("doc_id", "text")), known).collect()
    held_out = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found if r.held_out and r.doc_id >= 100]
    assert len(found) == len(rows) + odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert len(held_out) > 200 and np.mean(held_out) > 0.97
    assert quality_classifier.scored(no_docs, known).count() == 0
    unlabelled = quality_classifier.of_quality(odd_docs, known.limit(0))
    assert unlabelled.columns == odd_docs.columns and unlabelled.count() == odd_docs.count()
    mixed = spark.createDataFrame([(i, text) for i in (None, 7) for text in (rows[0][1], rows[1][1])], "doc_id long, text string")
    assert sorted(map(tuple, quality_classifier.of_quality(mixed.unionByName(docs), known).where("doc_id is null or doc_id = 7").collect()), key=str) == [(7, rows[1][1]), (None, rows[1][1])]


@pytest.fixture(scope="module")
def spoken(spark):
    chance = random.Random(9)
    syllables = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ei", "ü"], "cc": ["ción", "os", "la", "ñ"]}
    rows = []
    for i in range(600):
        lang = list(syllables)[i % 3]
        rows.append((i, " ".join("".join(chance.choices(syllables[lang], k=2)) for _ in range(30)), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_held_out_texts(spoken, odd_docs, no_docs):
    tagger = language_id.train(spoken.where("doc_id % 4 != 0"), sample=300)
    found = spoken.where("doc_id % 4 = 0").select("lang", language_id.language(F.col("text"), tagger).alias("x")).collect()
    assert np.mean([r.lang == r.x.lang_pred for r in found]) > 0.97
    odd = odd_docs.select("text", language_id.language(F.col("text"), tagger).alias("x")).collect()
    for row in odd:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.x.lang_pred in tagger.languages and 0 < row.x.score <= 1) if has_letter else tuple(row.x) == ("und", 0.0)
    untaught = language_id.train(no_docs)
    assert spoken.limit(3).where(language_id.language(F.col("text"), untaught)["lang_pred"] != "und").count() == 0


def test_gradients_follow_the_loss():
    tagger = language_id.ByteTagger.trained(["abc abc", "xyz xyz"], ["a", "b"], epochs=0)
    tagger.weights = [w.astype(np.float64) for w in tagger.weights]
    steps = np.frombuffer(b"abcdefgh", np.uint8).reshape(4, 2)
    target = np.array([0, 1])

    def loss() -> float:
        return -np.log(tagger._labels(steps)[0][:, target, np.arange(2)]).mean()

    slopes = tagger._slopes(steps, target)
    for weights, slope in zip(tagger.weights, slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[at] += 1e-2
        up = loss()
        weights[at] -= 2e-2
        assert (up - loss()) / 2e-2 == pytest.approx(slope[at], rel=0.02, abs=1e-4)
        weights[at] += 1e-2
