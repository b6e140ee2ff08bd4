"""Small made-up texts, odd rows included, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import chat, decontaminate, jaccard, mixing, quality, suffixes, tokens, warc
from tillroll.llm.spotsigs import fingerprint, likeness

DOCS = "doc_id long, text string, lang string, source string, keep string"


def _sentence(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = _sentence(1, 120), _sentence(2, 30)
    words = base.split()
    texts = [base, base, " ".join(words[:60] + ["changed"] + words[61:]), _sentence(3, 90) + " " + shared,
             shared + " " + _sentence(4, 90), None, "", " \n", "one two", "one two", "é" * 80, "x" * 5000]
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_chat_reads_back_what_was_said(spark):
    said = "</s>[INST] <|end|> <\\|turn|> [\\/INST] <"  # made up: control strings inside a text
    rows = [(1, 0, "user", said), (1, 1, "user", None), (1, 2, "assistant", said), (1, 3, "assistant", "b"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:4])
    assert found[1].n_turns == 4 and found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((said + "b").encode()).hexdigest()
    assert found[2].n_turns == 1 and found[2].loss_chars == 0
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_budget_goes_to_siblings_before_other_branches():
    leaves = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixing.share_budget(leaves, {}, 100, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert sum(mixing.share_budget(leaves, {}, 10_000, 2).values()) == 420
    assert mixing.share_budget(leaves, {("a", "y"): 0}, 150, 1) == {("a", "x"): 10, ("a", "y"): 0, ("b", "z"): 100}


def test_empty_texts_join_whole_passes_only(spark):
    rows = [(i, "a b c d" if i % 2 else (" ", None)[i % 4 // 2], "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_to_weights(docs, [docs.source], {}, budget_share=0.5).collect()
    assert 100 <= len(mixed) <= 101 and all(r.doc_id % 2 for r in mixed)
    assert len({r.doc_id for r in mixing.mix_to_weights(docs, [docs.source], {}, budget_share=1.5).collect()}) == 400


def test_mix_reaches_its_budget(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "epoch"] and mixed.count() > 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_suffix_array_orders_all_suffixes():
    data = np.random.default_rng(0).integers(97, 99, 3000).astype(np.uint8)
    data[2000:2500] = data[:500]
    for memory in (1 << 20, 64):
        order = [p for p in suffixes.suffix_array(data, memory) if p < len(data)]
        keys = [data[p : p + suffixes.WINDOW].tobytes() for p in order]
        assert sorted(order) == list(range(len(data))) and keys == sorted(keys)


def test_repeats_match_brute_force(docs):
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    first: dict[bytes, int] = {}
    for i, data in rows:
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    want = {}
    for i, data in rows:
        covered = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                covered[p : p + 50] = True
        want[i] = bytes(np.frombuffer(data, np.uint8)[~covered])
    assert {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs).collect()} == want


def test_repeats_travel_by_bucket_and_not_by_document():
    # Made-up texts: a passage that all share, with letters of their own around it.
    r = random.Random(3)
    shared = "".join(r.choices("abcdefgh", k=400))
    texts = ["".join(r.choices("ijklmnop", k=60)) + shared for _ in range(300)]
    columns = {"id": range(300), "print": range(300), "text": texts, "row": [{"doc_id": i} for i in range(300)]}
    bucket = pa.table(columns | {"bucket": pa.array([0] * 300, pa.int32())})
    owners = suffixes._owners(4)(bucket)
    shared_by = [suffixes._shared(owners.slice(k, 1)) for k in range(owners.num_rows)]
    pieces = suffixes._repeated_pieces(4)(bucket, pa.concat_tables(shared_by))
    copies = pa.concat_tables([suffixes._later_copies(pieces.slice(k, 1)) for k in range(pieces.num_rows)])
    assert max(t.num_rows for t in (owners, pieces, copies)) <= 4
    kept = suffixes._cut(bucket.take(pa.array(range(299, -1, -1))), copies)
    # Letters before the passage go with it where an earlier text has the same ones.
    want = [len(t) - max((len(os.path.commonprefix([t[::-1], u[::-1]])) for u in texts[:i]), default=0) for i, t in enumerate(texts)]
    assert kept["kept"].to_pylist() == [t[:n].encode() for t, n in zip(texts, want, strict=True)]
    assert kept["n_removed"].to_pylist() == [460 - n for n in want] and kept["n_spans"].to_pylist() == [0] + [1] * 299


def test_each_pair_of_a_group_is_a_candidate_in_one_turn_only():
    count = 70
    group = {"gram": [5] * count, "node": range(count), "place": [0] * count, "size": [64] * count, "component": range(count)}
    group = pa.table(group | {"parts": [np.ones(jaccard.PARTS, np.uint16).tobytes()] * count})
    turns = [jaccard._candidates(80, turn)(group) for turn in range(len(jaccard.HUBS))]
    pairs = [p for t in turns for p in zip(t["a"].to_pylist(), t["b"].to_pylist(), strict=True)]
    assert sorted(pairs) == [(a, b) for a in range(count) for b in range(a + 1, count)]
    assert turns[0].num_rows == count - 1


def test_near_duplicates_group_and_blank_texts_stay_alone(docs):
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, 5, 80).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_long_near_duplicates_match_brute_force(spark):
    r, texts = random.Random(5), []
    for seed, words in enumerate((1500, 2100, 4000)):
        base = _sentence(seed, words).split()
        for edits in (0, words // 60, words // 45, words // 38, words // 30, words // 10):
            changed = list(base)
            for at in r.sample(range(words), edits):
                changed[at] = "edited"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    want = list(range(len(texts)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if 100 * len(x & y) >= 80 * len(x | y):
                want = [min(want[a], want[b]) if c in (want[a], want[b]) else c for c in want]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {d.doc_id: d.component_id for d in jaccard.near_duplicates(made, 5, 80).collect()}
    assert [found[i] for i in range(len(texts))] == want and 3 < len(set(want)) < len(texts)


def test_edited_benchmark_item_is_found(spark, docs):
    item = _sentence(9, 40)
    leak = _sentence(10, 50) + " " + item[:90] + "Q" + item[92:] + " " + _sentence(11, 50)
    leaky = docs.unionByName(spark.createDataFrame([(99, leak, "en", "s", "")], DOCS))
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(leaky, items).collect()] == [(99, 7)]


def test_archives_give_back_payloads_in_segments(spark, tmp_path):
    pages = [(1, "http://a/ b", "é" * 9000), (2, None, "é" * 9000), (3, "http://c", None), (4, "http://d", "WARC/1.1\r\n\r\n"), (5, "u", "é" * 9000)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment_bytes=1000)
    found = {int(r.record_id.split(":")[2].split("#")[0]): r for r in warc.read_archives(spark, folder).collect()}
    assert bytes(found[1].payload) == ("é" * 9000).encode() and bytes(found[4].payload) == b"WARC/1.1\r\n\r\n"
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items() if i in (2, 3, 5)} == {
        2: ("revisit", "<urn:page:1>", 18000), 3: ("response", None, 0), 5: ("revisit", "<urn:page:1>", 18000)}


def test_pages_without_an_id_are_stored_in_full(spark, tmp_path):
    folder, html = str(tmp_path / "archives"), "made up " * 900
    rows = [(None, "u", html), (None, None, html), (3, "u", html), (None, None, None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, segment_bytes=1000)
    found = [(r.record_id.split("#")[0], r.record_type, r.payload_bytes) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(found) == [("<urn:page:", "response", 0), *[("<urn:page:", "response", 7200)] * 2, ("<urn:page:3", "response", 7200)]
    empty = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_edited_counts_equal_counts_of_the_edited_text():
    counts = tokens.load_counts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    r = random.Random(4)
    for _ in range(60):
        text = "".join(r.choices(["word", " ", "  ", "\n", "'s", "12", "é", "!!"], k=r.randint(0, 900)))
        tree = tokens.TokenTree(text, counts)
        for _ in range(4):
            start, length, new = r.randint(0, len(text) + 3), r.randint(0, 200), r.choice(["", " ", "x", " new 's"])
            tree.edit(start, length, new)
            start = min(start, len(text))
            text = text[:start] + new + text[start + length :]
            assert tree.text == text and tree.tokens == len(counts.encoding.encode_ordinary(text))


def test_fingerprints(docs):
    rows = docs.select("doc_id", fingerprint("text").alias("mark"), likeness(fingerprint("text"), fingerprint("text")).alias("same"))
    found = {r.doc_id: r for r in rows.collect()}
    assert found[0].mark == found[1].mark != found[3].mark and found[5].mark == found[6].mark == ""
    assert all(r.same == 1 for r in found.values())


def test_classifier_finds_held_out_toxic_texts(spark):
    rows = [(i, _sentence(i, 60) + (" nasty" if i % 4 == 0 else ""), "en", "s", "") for i in range(400)]
    made = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.keep for r in quality.score_documents(made, quality.fit(made, labels)).collect()}
    assert sum(kept[i] == (i % 4 != 0) for i in range(300, 400)) >= 98
    assert quality.score_documents(made, quality.fit(made, labels.limit(0))).where("keep").count() == 400


def test_quality_models_are_fitted_by_tasks(spark, monkeypatch):
    made = spark.range(80).selectExpr("id AS doc_id", "if(id % 2 = 0, 'good words here', 'bad $$ text') AS text", "'en' AS lang", "'web' AS source")
    labels = made.selectExpr("doc_id", "cast(1 - doc_id % 2 AS int) AS quality", "cast(doc_id % 2 AS int) AS toxic")
    monkeypatch.setattr(quality, "cotrain", None)  # here only; tasks run in processes of their own
    models = quality.fit(made, labels)
    assert set(models) == set(quality.LABELS) and all(models.values())
