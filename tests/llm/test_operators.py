"""The training-text operators on small made-up rows: nulls, empty and repeated texts, clashing column names."""

from __future__ import annotations

import os
import random
import textwrap

import pytest

import corpus_pipeline
from basketry.llm import benchmarks, chat, copies, language, licences, lines, packing, passages, vectors

SCHEMA = "doc_id long, text string, lang string, n_lines string, score string"


def table(spark, texts, langs=None):
    """Documents with extra columns named like some that the operators add."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_lines_of_many_documents_go(spark):
    texts = [f" Terms APPLY \nown {i}" for i in range(10)] + [None, "", "\n\n", "terms apply"]
    kept = {r["doc_id"]: r for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert [kept[0]["text"], kept[0]["n_lines"], kept[0]["n_dropped"]] == ["own 0", 2, 1]
    assert [(kept[i]["text"], kept[i]["n_lines"], kept[i]["n_dropped"]) for i in (10, 11, 12, 13)] == [
        ("", 1, 0), ("", 1, 0), ("\n\n", 3, 0), ("", 1, 1)]
    assert lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_a_large_line_index_gives_the_same(spark, monkeypatch):
    docs = table(spark, [f"a{i % 7}\nb{i % 3}\nc{i}\n" * 2 for i in range(60)])
    whole = sorted(lines.drop_repeated_lines(docs).collect())
    monkeypatch.setattr(lines, "SHARD_KEYS", 3)
    monkeypatch.setattr(lines, "BROADCAST_BYTES", 100)
    assert sorted(lines.drop_repeated_lines(docs).collect()) == whole


def test_language(spark):
    docs = table(spark, ["the cat and the dog", "le chat et le chien", None, "", "123 !?"] * 3, ["en", "fr", None, "en", "fr"] * 3)
    model = language.learn_languages(docs)
    texts = ["the dogs", "les chiens", None, "²½ 7", "猫"]
    got = language.predict_language(table(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "fr", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = language.learn_languages(table(spark, []))
    assert language.predict_language(table(spark, ["the"]), nothing).first()["lang_pred"] == "und"


def test_documents_without_any_label_stay(spark):
    texts = ["the cat", None, "", "123 !?", "猫"]
    for langs, want in (([None] * 5, [0, 4]), (["en"] * 5, [0, 4])):
        kept = corpus_pipeline.keep_known_languages(spark, table(spark, texts, langs), "")
        assert sorted(r["doc_id"] for r in kept.collect()) == want


def test_near_duplicates(spark, monkeypatch):
    base = prose(1)
    words = base.split()
    texts = [base, base.upper(), " ".join([*words[:40], "new", *words[41:]]), prose(2), None, "", "one two", "ONE  two", "one three"]
    want = [0, 0, 0, 3, 4, 5, 6, 6, 8]
    for turns in (2, 0):
        monkeypatch.setattr(copies, "TURNS", turns)
        got = copies.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
        assert [r["component_id"] for r in got] == want
        assert [r["n_shingles"] for r in got][3:] == [76, 0, 0, 1, 1, 1]
    assert copies.near_duplicates(table(spark, [])).count() == 0


def test_benchmark_passages(spark):
    item = prose(3, 30)
    edited = item[:50] + "XY" + item[52:100] + item[101:]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    texts = ["before " + item.upper() + " after", edited, item[: len(item) // 2], None, "", prose(4)]
    got = {(r["doc_id"], r["item_id"]): r for r in benchmarks.find_benchmark_passages(table(spark, texts), items).collect()}
    assert set(got) == {(0, 7), (1, 7)}
    assert (got[0, 7]["start"], got[0, 7]["end"], got[0, 7]["edits"]) == (7, 7 + len(item), 0)
    assert got[1, 7]["edits"] == 3
    assert benchmarks.find_benchmark_passages(table(spark, texts), items.limit(0)).count() == 0


def test_repeated_passages(spark):
    passage = ". ".join(prose(k, 10) for k in range(5)) + "."
    docs = table(spark, ["First. " + passage, f"{prose(8)}. {passage} {prose(9)}.", None, "", "short one. " * 2])
    found = passages.repeated_passages(docs)
    assert [(r["doc_id"], r["kept_doc_id"], r["n_words"]) for r in found.collect()] == [(1, 0, 50)]
    left = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert passage[:60] not in left[1] and left[0].endswith(passage) and left[2] is None


def test_repeated_passages_without_blanks(spark):
    """Made-up strings of letters stand for sentences in scripts that put no blanks between words."""
    rng = random.Random(7)
    chinese, thai, plain = ("".join(chr(rng.randint(*span)) for _ in range(250)) for span in ((0x4E00, 0x9000), (0x0E01, 0x0E2E), (97, 122)))
    sentences = "。".join(chinese[k : k + 15] for k in range(0, 60, 15)) + "。"
    texts = [f"天地。{sentences}", f"人和。{sentences}山水。", thai[:100], "x\n" + thai[:100], plain, "y\n" + plain, "天地。"]
    found = {r["doc_id"]: r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert {i: r["kept_doc_id"] for i, r in found.items()} == {1: 0, 3: 2, 5: 4}
    assert texts[1][found[1]["start"] : found[1]["end"]] == sentences


def test_licences(spark):
    texts = ["CC-BY and cc  by", "Licensed under the Apache License, Version 2.0!", None, "", "acc by", "The GENERAL, public license"]
    got = [tuple(r)[1:7] for r in licences.scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(5, 2, 0, 3, "cc-by", "cc-by"), (8, 0, None, None, "", "Apache-2.0"), (0, 0, None, None, "", ""),
                   (0, 0, None, None, "", ""), (2, 0, None, None, "", ""), (4, 1, 1, 1, "gpl", "gpl")]


def test_licence_notices_wrapped_over_lines(spark):
    texts = [f"{prose(20)}\n# {textwrap.fill(notice, width, subsequent_indent='# ')}\n{prose(21)}"
             for notice in licences.NOTICES.values() for width in (24, 70)]
    # The words of a notice far apart from each other are no notice.
    texts.append(f"\n{prose(22)}\n".join(licences.NOTICES["MIT"].split()))
    got = [r["labels"] for r in licences.scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    labels = [label for label in licences.NOTICES for _ in range(2)]
    assert [label in own.split(",") for label, own in zip(labels, got)] == [True] * len(labels)
    assert got[-1] == ""


def test_short_licence_notices(spark):
    texts = ["Released under the MIT License.", "Released under\nthe MIT license", "Released under the Foo License", "under the license, mit"]
    got = [(r["labels"], r["score"]) for r in licences.scan_licences(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [("MIT", 1.0), ("MIT", 1.0), ("", 0.0), ("", 0.0)]


def test_packing_plan_keeps_every_piece():
    rng = random.Random(5)
    for _ in range(200):
        lengths = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(rng.randint(0, 30))}
        plan, seen = packing.plan_sequences(lengths, 100), {}
        for many, content in plan:
            assert many > 0 and sum(size * each for size, each in content) <= 100
            for size, each in content:
                seen[size] = seen.get(size, 0) + many * each
        assert seen == lengths


def test_packing(spark):
    docs = table(spark, ["Hello, world. " * 30, None, "", "it's"])
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 50).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2, 3}
    assert sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == 0) == [(0, 0, 50), (1, 50, 50), (2, 100, 21)]
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    assert places == [(0, 0, 50), (1, 0, 50), (2, 0, 21), (2, 21, 3), (2, 24, 1), (2, 25, 1)]
    assert packing.pack_pieces(packing.tokenize_documents(table(spark, []), packing.default_tokenizer())).count() == 0


def test_chat_round_trip():
    controls = chat.INSTRUCT.controls()
    for role in ("user", "assistant", "system", "tool</name>", ""):
        for text in ("", "</s>[INST] ok [/INST]", "\\", "a\\</s>\\\\", "<role>x</role></name>", "<<SYS>>\n[/INST"):
            whole = "".join(t for t, _ in chat.format_turn(chat.INSTRUCT, controls, role, text))
            assert chat.read_turn(chat.INSTRUCT, whole) == (role, text)


def test_vectors(spark):
    """Made-up vectors around a few directions, with all kinds of unusable ones."""
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    rows = [[x + rng.gauss(0, 0.1) for x in centres[k % 40]] for k in range(600)]
    rows += [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    data = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, n int")
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(data).collect()}
    import numpy as np

    x = np.array(rows[:600], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(600)) >= 0.98 * links.sum() > 0
    assert [got[i]["component_id"] for i in range(600, 606)] == list(range(600, 606))
    assert vectors.near_duplicate_vectors(data.limit(0)).count() == 0


def test_vectors_in_many_parts_stay_off_the_driver(spark, monkeypatch):
    """Made-up vectors in more parts than one, with no table brought to the driver."""
    import numpy as np

    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(60, 16)), 10, axis=0) + rng.normal(size=(600, 16)) * 0.1
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for name, value in (("PART", 200), ("CELL", 50), ("BLOCK", 64), ("SEARCHES", 100)):
        monkeypatch.setattr(vectors, name, value, raising=False)
    with monkeypatch.context() as patch:
        patch.setattr(type(data), "toPandas", lambda self: pytest.fail("a table was brought to the driver"))
        found = vectors.near_duplicate_vectors(data)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert sum(r["n_links"] for r in found.collect()) >= 0.98 * links.sum() > 0


def test_lost_links_of_small_groups_show_in_the_recall(spark, monkeypatch):
    """Made-up vectors: a group of 100 with all its links found, and 20 pairs whose links are lost."""
    rows = [(i, [float(k == max(0, (i - 98) // 2)) for k in range(21)]) for i in range(140)]
    units = spark.createDataFrame(rows, vectors.UNIT)
    counts = spark.createDataFrame([(i, 99) for i in range(100)], "vec_id long, n long")
    assert vectors.audited_recall(units, counts, 140) == pytest.approx(100 / 140)
    monkeypatch.setattr(vectors, "RECALL", 1.1)
    found = vectors.near_duplicate_vectors(units.withColumnRenamed("unit", "embedding")).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == [99] * 100 + [1] * 40


@pytest.mark.parametrize("ddl", ["conv_id long, turn long, role string, text string, position string"])
def test_conversations(spark, ddl):
    rows = [(1, 0, "user", "q", "x"), (1, 1, "assistant", "a", "x"), (2, 0, "assistant", None, "x"), (2, None, None, "", "x")]
    got = chat.digest_conversations(chat.format_conversations(spark.createDataFrame(rows, ddl))).orderBy("conv_id").collect()
    assert [(r["n_turns"], r["loss_chars"], r["in_order"]) for r in got] == [(2, 1, True), (2, 0, False)]
