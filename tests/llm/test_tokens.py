"""Token ids found word by word are the tokenizer's own ids for the whole text."""

from __future__ import annotations

import array
import random

import pytest
from tokenizers import Tokenizer

from basketry.llm import packing

PIECES = [
    "the", "Cat", "it's", "x86", "ÉTÉ", "İ", "İzmir", "Özal", "ΣΑΣ", "ς", "猫", "こんにちは", "한국어", "é", "ﬁn", "ǅ", "ß", "12", "²", "Ⅷ",
    ".", ",", "...", "!?", "'s", "_", "-", "(", ")", "̇", "‍", " ", " ", "\x00", "\x1c", "👩‍💻", "don't", "a.b", "U.S.",
]


@pytest.mark.parametrize("remembered", [5, 10_000])
def test_ids_are_the_tokenizers_own(monkeypatch, remembered):
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    rng, path = random.Random(4), packing.default_tokenizer()
    texts = ["İ. Özal geldi", "İ, b", "a ,. b", "_. c", None, "", " "]
    texts += ["".join(rng.choice(PIECES) + rng.choice(["", " ", " ", "\n", "\t", "  "]) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    tokenizer, words = Tokenizer.from_file(path), packing.WordTokens(path)
    for at in range(0, len(texts), 50):
        part = texts[at : at + 50]
        for text, ids in zip(part, words.encode(part), strict=True):
            assert list(array.array("I", ids)) == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


class Counted:
    """A tokenizer that counts the strings it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.strings = tokenizer, 0

    def encode_batch(self, texts, **options):
        self.strings += len(texts)
        return self.tokenizer.encode_batch(texts, **options)

    def encode_batch_fast(self, texts, **options):
        self.strings += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_with_signs_are_tokenised_together():
    words = packing.WordTokens(packing.default_tokenizer())
    tokenizer, words.tokenizer = words.tokenizer, Counted(words.tokenizer)
    text = " ".join(f"w{i}&& it's{i}" for i in range(500))
    assert list(array.array("I", words.encode([text])[0])) == tokenizer.encode(text, add_special_tokens=False).ids
    assert words.tokenizer.strings <= 1000 / packing.TOGETHER + 1


def test_the_sign_between_words_may_stand_in_texts():
    path = packing.default_tokenizer()
    tokenizer, words = Tokenizer.from_file(path), packing.WordTokens(path)
    texts = ["a | b", "|", "a|b || c", "x |, y|. z", "é| |é", "¦ ｜ ∣ a"]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert list(array.array("I", ids)) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
