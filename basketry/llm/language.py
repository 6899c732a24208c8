"""Language identification by known words, backing off to character n-grams.

A word that the labelled texts hold is scored by its log frequency in each
language.  An unseen word is scored by its longest character n-grams that are
known in any language, then by shorter ones.  A text's scores are the sums
over its words, turned into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import add_columns, emit_rows
from basketry.session import read_table

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Longest and shortest n-gram that an unseen word is looked up by; ^ and $ mark its ends.
LONGEST, SHORTEST = 5, 1
#: Words whose scores a task remembers before it starts over.
REMEMBERED = 250_000


def n_grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: rows of ``scores``, by word and by n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def evidence(self, word: str) -> list[int]:
        """Rows that speak for a word: its own, or those of its longest known n-grams; none if it has no known one."""
        if word in self.words:
            return [self.words[word]]
        for n in range(LONGEST, SHORTEST - 1, -1):
            rows = [self.grams[gram] for gram in n_grams(word, n) if gram in self.grams]
            if rows:
                return rows
        return []

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row of log frequencies per word, the mean of its evidence."""
        rows = [self.evidence(word) for word in words]
        many = np.fromiter(map(len, rows), np.int64, len(rows))
        sums = np.zeros((len(words), len(self.languages)))
        if many.any():
            known = np.flatnonzero(many)
            flat = np.fromiter((row for own in rows for row in own), np.int64, many.sum())
            sums[known] = np.add.reduceat(self.scores[flat], np.cumsum(many[known]) - many[known])
        return sums / np.maximum(many, 1)[:, None]


def learn_languages(
    labelled: DataFrame, max_docs: int = 20_000, max_words: int = 100_000, max_grams: int = 100_000
) -> LanguageModel:
    """Word and n-gram log frequencies from rows of (doc_id, text, lang) with neither text nor lang null.

    The model is fitted on a sample of about ``max_docs`` rows, chosen by a
    hash of doc_id, and keeps the most frequent ``max_words`` words and
    ``max_grams`` n-grams, so its size is bounded whatever the corpus.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    n = labelled.count()
    share = min(1.0, max_docs / max(n, 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(math.ceil(share * 1_000_000)))

    def start():
        def compute(langs, texts):
            found: Counter[tuple[str, str]] = Counter()
            for lang, text in zip(langs, texts, strict=True):
                found.update((lang, word) for word in WORD.findall(text.lower()))
            return [k[0] for k in found], [k[1] for k in found], list(found.values())

        return compute

    def grams():
        def compute(langs, words, counts):
            found: Counter[tuple[str, str]] = Counter()
            for lang, word, count in zip(langs, words, counts, strict=True):
                for k in range(SHORTEST, LONGEST + 1):
                    for gram in n_grams(word, k):
                        found[lang, gram] += count
            return [k[0] for k in found], [k[1] for k in found], list(found.values())

        return compute

    schema = "lang string, entry string, n long"
    words = emit_rows(sample, ["lang", "text"], schema, start).groupBy("lang", "entry").agg(F.sum("n").alias("n")).persist()
    pieces = emit_rows(words, ["lang", "entry", "n"], schema, grams).groupBy("lang", "entry").agg(F.sum("n").alias("n"))

    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())

    def most_frequent(counts: DataFrame, limit: int) -> tuple[dict[str, int], np.ndarray]:
        """The most frequent entries, and their smoothed log frequency in each language."""
        in_each = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(languages)]
        by_entry = counts.groupBy("entry").agg(F.sum("n").alias("n"), *in_each)
        table = by_entry.orderBy(F.desc("n"), "entry").limit(limit).toPandas()
        seen = table[[f"n{k}" for k in range(len(languages))]].to_numpy(float) + 0.5
        return {entry: at for at, entry in enumerate(table["entry"])}, np.log(seen / (seen.sum(axis=0) + 0.5))

    known, word_scores = most_frequent(words, max_words)
    grams_known, gram_scores = most_frequent(pieces, max_grams)
    words.unpersist()
    grams_known = {gram: at + len(known) for gram, at in grams_known.items()}
    return LanguageModel(languages, known, grams_known, np.vstack([word_scores, gram_scores]))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    Only the text counts, all of it.  A text that is null or has no letter is
    ``und`` with score 0, as is every text under a model without languages.
    Words that the model cannot place add nothing; ties go to the first
    language by name.  Columns named ``lang_pred`` or ``score`` are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = held.value
        rows: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))

        def one(text: str | None) -> tuple[str, float]:
            nonlocal table
            words = WORD.findall((text or "").lower())
            if not words or not model.languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            new = [word for word in dict.fromkeys(words) if word not in rows]
            if len(rows) + len(new) > REMEMBERED:
                rows.clear()
                new = list(dict.fromkeys(words))
            if len(rows) + len(new) > len(table):
                table = np.vstack([table, np.zeros((len(table) + len(new) + 1024, len(model.languages)))])
            table[len(rows) : len(rows) + len(new)] = model.word_scores(new)
            rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
            total = table[[rows[word] for word in words]].sum(axis=0)
            best = int(total.argmax())
            return model.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())

        def compute(texts):
            return zip(*map(one, texts), strict=True) if texts else ([], [])

        return compute

    return add_columns(docs, ["text"], "lang_pred string, score double", start)


def run_predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
