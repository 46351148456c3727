"""Near-duplicates, components and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from terrace.llm.components import connected_components
from terrace.llm.decontamination import passages_in, without_passages
from terrace.llm.simhash import near_duplicates, one_per_group


def plain_simhash(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(nodes: list[int], linked) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_stars_and_repeats(spark):
    chance = random.Random(3)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    pairs += [(chance.randint(300, 360), chance.randint(300, 360)) for _ in range(40)]
    links = {frozenset(p) for p in pairs}
    nodes = sorted({n for a, b in pairs if a != b for n in (a, b)})
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    label = components_of(nodes, lambda a, b: frozenset((a, b)) in links)
    assert {n: found.get(n, n) for n in nodes} == label


def test_groups_equal_all_pairs(spark, odd_docs, no_docs):
    chance = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):  # copies in which a few words differ
        text = rows[chance.randrange(len(rows))][1].split() if i % 4 else chance.choices(words, k=300)
        text = [chance.choice(words) if chance.random() < 0.004 else w for w in text]
        rows.append((1000 - i, " ".join(text)))
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    prints = {i: plain_simhash(text) for i, text in texts.items()}
    label = components_of(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    named = [r for r in found if r.doc_id is not None]
    assert len(found) == docs.count() and len(set(label.values())) < len(label)
    assert all(r.fingerprint % 2**64 == prints[r.doc_id] and r.component_id == label[r.doc_id] for r in named)
    kept = one_per_group(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(label.values()))
    assert [r.text for r in kept if r.doc_id is None] == ["one"]
    assert one_per_group(odd_docs).columns == odd_docs.columns and near_duplicates(no_docs).count() == 0


def test_texts_that_share_an_id_or_have_none_stay(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "green", "blue"))
    rows = [(1, one), (1, two), (1, two), (None, three), (None, three), (None, one), (2, one)]
    found = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, one), (1, two), (None, three)], key=str)


def edits(a: str, b: str) -> int:
    """Least edits between a and any part of b."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [row[0] + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_within_the_edit_budget_are_found(spark, odd_docs, no_docs):
    chance = random.Random(2)
    letters = "abcdefgh   "
    items = [(i, "".join(chance.choices(letters, k=chance.randint(40, 160)))) for i in range(6)] + [(6, None), (7, "too short to miss"), (8, "")]
    rows = []
    for i in range(80):
        text = list(items[i % 6][1].upper() if i % 3 else items[i % 6][1])
        for _ in range(chance.randint(0, len(text) // 7)):
            at = chance.randrange(len(text))
            text[at : at + chance.randint(0, 1)] = chance.choice(["z", "", "q"])
        rows.append((i, "xyz " * (i % 5) + "".join(text) + "\nend" * (i % 2)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", passages_in(F.col("text"), benchmark).alias("found")).collect()}
    for i, text in rows:
        item, passage = items[i % 6]
        least = edits(passage, text.lower().replace("\n", " "))
        costs = [m.edits for m in found[i] if m.item_id == item]
        assert (min(costs) == least) if least <= len(passage) // 10 else not costs
    clean = without_passages(odd_docs, benchmark)
    assert clean.count() == odd_docs.count() and clean.columns == odd_docs.columns
    assert without_passages(no_docs, benchmark).count() == 0
    assert without_passages(docs, benchmark.limit(0)).count() == len(rows)


def test_passages_of_every_length_are_found_with_a_tenth_edited(spark):
    chance = random.Random(8)
    items = [(size, "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=size))) for size in range(1, 64)]
    rows = []
    for size, passage in items:
        for _ in range(12):
            text = list(passage)
            for at in chance.sample(range(size), size // 10):
                text[at] = chance.choice(["#", "", text[at] + "#"])
            rows.append((size, "0" * chance.randint(0, 9) + "".join(text) + "1" * chance.randint(0, 9)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", passages_in(F.col("text"), spark.createDataFrame(items, "item_id long, text string")).alias("found")).collect()
    assert len(found) == len(rows) and all(any(m.item_id == r.doc_id and m.edits <= r.doc_id // 10 for m in r.found) for r in found)
