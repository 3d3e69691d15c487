"""Language identification that allows for texts in several languages.

Each word gets a score for each learned language from the character trigrams in
and around it.  The word's script narrows the candidates first: a language never
seen in that script is far behind.  The best labelling of the whole text is found by
Viterbi's algorithm, in which changing the language from one word to the next
costs a penalty, so spans of a second language are found and stray words are
not.  The language with the most letters is the text's, and its share of the
letters is the score.

The trigrams are learned from a bounded sample of texts for each language.
A text that is null or has no letter is ``und`` with score 0, as is every text
if nothing could be learned.  Repeated rows get equal answers, ties go to the
language first in the alphabet, and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formshift.llm.quality import fold
from formshift.llm.tables import keep, read

#: About so many texts are learned from for each language.
SAMPLE = 2000
SLOTS = 1 << 16
PENALTY = 12.0
UNKNOWN = "und"

#: First code point of each script's range and its number; 0 is what no language owns.
SCRIPTS = ((0x41, 1), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x900, 7), (0x980, 8), (0xE00, 9),
           (0xE80, 8), (0x10A0, 10), (0x1100, 11), (0x1200, 8), (0x1E00, 1), (0x1F00, 2), (0x2000, 1), (0x2E80, 12),
           (0x3040, 13), (0x3100, 12), (0x3130, 11), (0x3190, 12), (0xA000, 8), (0xAC00, 11), (0xD7B0, 8), (0xF900, 12),
           (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6), (0xFF00, 1), (0xFF66, 13), (0x10000, 8), (0x1D400, 1), (0x1D800, 8),
           (0x20000, 12))
N_SCRIPTS = 14


def _letters() -> np.ndarray:
    """The script of every code point that is a letter; of others 0."""
    starts, numbers = np.array(SCRIPTS).T
    points = np.arange(0x110000)
    scripts = numbers[np.maximum(0, np.searchsorted(starts, points, "right") - 1)]
    return np.where([chr(p).isalpha() for p in points], scripts, 0).astype(np.uint8)


SCRIPT_OF = _letters()


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each letter, the slot of the trigram around it and its script; and where words start among the letters."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = SCRIPT_OF[points]
    letter = scripts > 0
    shown = np.where(letter, points, 32).astype(np.uint32)
    mixed = (shown[:-2] * np.uint32(0x9E3779B1) ^ shown[1:-1] * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ shown[2:] * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)
    inside = letter[1:-1]
    first = (inside & ~letter[:-2])[inside]
    return (mixed >> np.uint32(16))[inside], scripts[1:-1][inside], np.flatnonzero(first)


@dataclass
class LanguageModel:
    """Log-probability of each trigram slot by language, and how far behind a language is in each script."""

    languages: list[str]
    slots: np.ndarray    # SLOTS x languages
    scripts: np.ndarray  # N_SCRIPTS x languages

    def spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The language of each word (as its place in ``languages``) and the word's number of letters."""
        codes, scripts, starts = trigrams(text)
        if not len(codes) or not self.languages:
            return np.empty(0, int), np.empty(0, int)
        words = np.add.reduceat(self.slots[codes], starts).astype(np.float64) + self.scripts[scripts[starts]]
        return best_path(words, PENALTY), np.diff(np.append(starts, len(codes)))

    def identify(self, text: str | None) -> tuple[str, float]:
        path, letters = self.spans(text)
        if not len(path):
            return UNKNOWN, 0.0
        totals = np.bincount(path, letters, len(self.languages))
        return self.languages[int(totals.argmax())], float(totals.max() / totals.sum())


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels, one per row of ``scores``, with the highest sum less ``penalty`` for each change."""
    single = int(scores.sum(0).argmax())
    # Each stretch between two changes must gain more than a change costs, or the first and last stretch
    # together must, as they have one change less than stretches; if neither is so, no change pays.
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [single]], axis=0)])
    inner, ends = (gains - np.minimum.accumulate(gains, axis=0)).max(), gains.max() + (gains[-1] - gains).max()
    if max(inner, ends) <= penalty:
        return np.full(len(scores), single)
    came_from = np.empty(scores.shape, np.int32)
    best, stay = np.zeros(scores.shape[1]), np.arange(scores.shape[1])
    for at, row in enumerate(scores):
        top = int(best.argmax())
        change = best[top] - penalty > best
        came_from[at] = np.where(change, top, stay)
        best = np.where(change, best[top] - penalty, best) + row
    path = np.empty(len(scores), np.int64)
    label = int(best.argmax())
    for at in range(len(scores) - 1, -1, -1):
        path[at] = label
        label = came_from[at, label]
    return path


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each trigram slot, and behind those each script, occurs in this partition's texts of a language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            codes, scripts, _ = trigrams(text)
            counts.setdefault(lang, np.zeros(SLOTS + N_SCRIPTS, np.int64))
            counts[lang][:SLOTS] += np.bincount(codes, minlength=SLOTS)
            counts[lang][SLOTS:] += np.bincount(scripts, minlength=N_SCRIPTS)
    for lang, found in counts.items():
        slots = np.union1d(np.flatnonzero(found), [0])  # a language without letters is known too
        yield pd.DataFrame({"lang": lang, "slot": slots, "n": found[slots]})


def learn(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang) all languages that they name.

    From a language with more than ``sample`` texts about that many are taken, by a hash of their id.
    """
    named = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    # One row per language, of known size when it is joined, so that texts need not be shuffled to be sampled.
    sizes = keep(named.groupBy(F.col("lang").alias("of")).agg(F.count(F.lit(1)).alias("n")), "language-sizes")
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    counted = (named.join(sizes, F.col("lang") == F.col("of")).where(spot * F.col("n") < sample).select("lang", "text")
               .mapInPandas(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
               .toPandas())
    if counted.empty:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros((N_SCRIPTS, 0)))
    languages, column = np.unique(counted["lang"].to_numpy(str), return_inverse=True)
    table = np.zeros((SLOTS + N_SCRIPTS, len(languages)))
    table[counted["slot"], column] = counted["n"]
    slots, scripts = table[:SLOTS] + 0.5, table[SLOTS:]
    common = scripts / np.maximum(1, scripts.sum(0)) > 0.001
    logs = np.log(slots / slots.sum(0))
    return LanguageModel(languages.tolist(), (logs - logs.mean(1, keepdims=True)).astype(np.float32),
                         np.where(common | ~common.any(1, keepdims=True), 0.0, -4 * PENALTY))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score in place of the text."""
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    schema = StructType([docs.schema[c] for c in kept]).add("lang_pred", "string").add("score", "double")

    def identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.identify(text) for text in batch["text"]]
            yield batch[kept].assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    return docs.select(*kept, "text").mapInPandas(identified, schema)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model that saw no document of the held-out fold."""
    docs = read(spark, folder, "documents")
    model = learn(docs.where(fold("doc_id", 4) != 2))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
