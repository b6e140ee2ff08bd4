"""Benchmark items in documents, against the edit distance of every item to every document."""

import random

from tillroll.llm.decontaminate import find_leaks, least_distance


def _pairs(spark, docs, items):
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return {(r.doc_id, r.item_id): r.distance for r in found.collect()}


def test_edits_spread_over_an_item(spark):
    # Made-up words, with edits put in for the test.
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghiklmnoprstu", k=r.randint(2, 9))) for _ in range(300)]

    def text(count):
        return " ".join(r.choices(words, k=count))

    items = [(k, text(r.randint(3, 50))) for k in range(30)]
    docs = []
    for k in range(240):
        item = list(items[k % 30][1])
        step = r.choice([9, 10, 11, 20])
        for at in range(len(item) - 1 - r.randrange(step), 0, -step):
            item[at : at + 1] = r.choice([[], ["#"], [item[at], "#"]])
        docs.append((k, f"{text(30)} {''.join(item)} {text(30)}"))
    want = {}
    for doc, body in docs:
        for number, item in items:
            distance = least_distance(item.encode(), body.encode())
            if distance <= 0.1 * len(item):
                want[doc, number] = distance
    assert len(want) > 120 and sum(d > 0.07 * len(items[k][1]) for (_, k), d in want.items()) > 40
    assert _pairs(spark, docs, items) == want


def test_items_inside_text_without_spaces(spark):
    # Made up for the test: characters in random order.
    r = random.Random(5)
    before, item, after = ("".join(chr(r.randint(0x4E00, 0x9000)) for _ in range(n)) for n in (200, 60, 200))
    assert _pairs(spark, [(1, before + item + after), (2, before + after)], [(7, item)]) == {(1, 7): 0}
