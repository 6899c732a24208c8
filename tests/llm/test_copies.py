"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

from basketry.llm import copies


def plain_groups(texts):
    """(doc_id, set size, component) by comparing every two documents."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    return [(i, len(s), component[i]) for i, s in enumerate(sets)]


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(3000)) for _ in range(n)]


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = "edit" + str(rng.randrange(10**6))
    return text


def grouped(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = copies.near_duplicates(docs).orderBy("doc_id").collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    return [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found]


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    common, texts = words(rng, 120), [None, "", " \n", "a b", "A  b", "a b c", "x " * 40, "x " * 50]
    for _ in range(12):
        own = words(rng, rng.randint(60, 200))
        texts += [" ".join(edited(rng, own, rng.randint(0, 8))) for _ in range(6)]
    # Documents of a passage that all hold and of words of their own: up to six sevenths in common.
    for share in (30, 60, 100, 120):
        texts += [" ".join(common + words(rng, 150 - share)) for _ in range(12)]
    # A chain: each text is near to the next, the first and last are not.
    chain = words(rng, 150)
    for step in range(10):
        chain = chain[4:] + words(rng, 4)
        texts.append(" ".join(chain).upper() if step % 2 else "\t".join(chain))
    assert grouped(spark, texts) == plain_groups(texts)


def test_common_passage_forms_few_pairs(spark, monkeypatch):
    rng, compared = random.Random(5), []
    confirmed = copies._confirmed

    def counted(pairs, nodes, docs):
        compared.append(pairs.count())
        return confirmed(pairs, nodes, docs)

    monkeypatch.setattr(copies, "_confirmed", counted)
    common, totals = words(rng, 100), []
    for n in (100, 300):
        compared.clear()
        texts = [" ".join(common + words(rng, 100)) for _ in range(n)]
        assert len({c for _, _, c in grouped(spark, texts)}) == n
        totals.append(sum(compared))
    assert totals[1] <= 5 * totals[0], "pairs grow with the documents, not with their square"
