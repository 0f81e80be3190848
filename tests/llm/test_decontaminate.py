from __future__ import annotations

import random

from encore.llm import decontaminate as dc

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november".split()
PLAIN = lambda rng, n: " ".join(rng.choice(WORDS) + str(rng.randint(10, 99)) for _ in range(n))


def edits(rng, text, n):
    """`text` with n random single-character edits, made up for the test."""
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "#", "#" + text[i]]) + text[i + 1:]
    return text


def brute_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != c)))
        row = new
    return min(row)


def test_matches_equal_brute_force():
    rng = random.Random(3)
    items = [(i, PLAIN(rng, 8)) for i in range(6)]
    matcher = dc.Matcher(items, 0.1)
    seen = 0
    for _ in range(60):
        item = rng.choice(items)[1]
        text = PLAIN(rng, 5) + " " + edits(rng, item, rng.randint(0, 10)) + " " + PLAIN(rng, 5)
        want = {i: d for i, t in items if (d := brute_distance(t, text)) <= int(len(t) * 0.1)}
        assert matcher.matches(text) == want
        seen += len(want)
    assert 20 < seen < 60


def test_documents_with_items_are_found_and_dropped(spark):
    rng = random.Random(5)
    items = [(i, PLAIN(rng, 12)) for i in range(4)]
    planted = [PLAIN(rng, 3000) + "\n" + items[0][1].upper().replace(" ", " \n "), items[1][1], edits(rng, items[2][1], 3)]
    texts = planted + [PLAIN(rng, 40), items[3][1][:50], "", None]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)] * 2, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (8, ""), (9, None), (0, items[0][1])], "item_id long, text string")
    for chars in (10**6, 150):
        found = dc.find_benchmark_items(docs, bench, chars_per_pass=chars).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0)] * 2 + [(1, 1)] * 2 + [(2, 2)] * 2
        left = dc.drop_contaminated(docs, bench, chars_per_pass=chars)
        assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [3, 3, 4, 4, 5, 5, 6, 6]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x y z")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark_items(docs, none).count() == 0 and dc.drop_contaminated(docs, none).count() == 1
    assert dc.find_benchmark_items(docs.limit(0), none).count() == 0


def test_items_without_an_id_and_with_a_repeated_one(spark):
    rng = random.Random(8)
    texts = [PLAIN(rng, 12) for _ in range(5)]
    items = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[2][:-1] + "#"), (1, texts[2][:-2] + "##"), (2, texts[3])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chars in (10**6, 100):
        found = dc.find_benchmark_items(docs, bench, chars_per_pass=chars).collect()
        assert sorted(map(tuple, found)) == [(0, None, 0), (1, None, 0), (2, 1, 0), (3, 2, 0)]
        assert [r["doc_id"] for r in dc.drop_contaminated(docs, bench, chars_per_pass=chars).collect()] == [4]
