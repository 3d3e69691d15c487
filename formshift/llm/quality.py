"""Quality of texts, scored by a factorisation machine.

A text's features are its distinct words, hashed, and its structure: shares of
capitals, digits, punctuation, symbols and line ends, word length, repetition
and length, each cut into steps.  The machine gives every feature a weight and
a short vector, and every pair of features interacts by the product of their
vectors.  The sum over all pairs is half of (squared sum minus sum of squares),
so scoring takes time in proportion to the number of features, not of pairs.

The machine is fitted on a bounded sample of labelled texts, whose features are
made by the tasks.  Ids, languages, sources and stored counts are never used.
A null text counts as empty; an empty text is scored by its structure alone.
Repeated rows get equal scores, extra columns are ignored, and without any
label of one kind every text gets the share of good labels (0.5 if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formshift.llm.shingles import mix, word_hashes
from formshift.llm.tables import read

#: At most about so many labelled texts are used for fitting.
SAMPLE = 8000
WORD_SLOTS = 1 << 15
STEPS = 16
FACTORS = 8
ACCEPTED = 0.3
GRADIENT_STEPS, BATCH, RATE, DECAY = 1500, 64, 0.05, 1e-5

#: Kinds of bytes: 0 lower-case, 1 capital, 2 digit, 3 white space, 4 line end, 5 punctuation, 6 symbol, 7 beyond ASCII.
KINDS = np.array([7 if b > 127 else 4 if b == 10 else 3 if chr(b).isspace() or b < 32 else 2 if chr(b).isdigit()
                  else 1 if chr(b).isupper() else 0 if chr(b).islower() else 5 if chr(b) in ".,;:'\"?()-" else 6
                  for b in range(256)], np.uint8)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct words, and the structure as numbers."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.bincount(KINDS[np.frombuffer(raw, np.uint8)], minlength=8)
    words = word_hashes(text)
    distinct = np.unique(words)
    lines = raw.split(b"\n")
    letters, count = max(1, kinds[0] + kinds[1]), max(1, len(words))
    structure = np.array([
        kinds[1] / letters, kinds[2] / max(1, len(raw)), kinds[5] / count, kinds[6] / count, kinds[7] / max(1, len(raw)),
        kinds[4] / count, (len(raw) - kinds[3] - kinds[4]) / count, len(distinct) / count / (1 + np.log(count)) ** -0.5,
        np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0, 1 - len(set(lines)) / len(lines), np.log1p(len(words)),
    ], np.float32)
    return np.unique(mix(distinct) % np.uint64(WORD_SLOTS)).astype(np.int32), structure


@dataclass
class FactorisationMachine:
    """``edges`` cut each structure number into steps; one weight and vector for each word slot and step."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def row(self, slots: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices and values of a text's features; words together weigh as much as one step."""
        steps = (structure[:, None] > self.edges).sum(1) + np.arange(len(structure)) * STEPS + WORD_SLOTS
        values = np.ones(len(slots) + len(steps), np.float32)
        values[:len(slots)] = 1 / np.sqrt(max(1, len(slots)))
        return np.concatenate([slots, steps]), values

    def score(self, slots: np.ndarray, structure: np.ndarray) -> float:
        index, x = self.row(slots, structure)
        terms = self.vectors[index] * x[:, None]
        pairs = (np.square(terms.sum(0)) - np.square(terms).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[index] @ x + pairs, -30, 30))))


def fit(slots: list[np.ndarray], structures: np.ndarray, labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Fit by gradient steps scaled to each parameter's past gradients (AdaGrad) on the logistic loss."""
    size = WORD_SLOTS + structures.shape[1] * STEPS
    random = np.random.default_rng(seed)
    quantiles = np.quantile(structures, np.linspace(0, 1, STEPS + 1)[1:-1], axis=0).T if len(labels) else np.zeros(
        (structures.shape[1], STEPS - 1))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    machine = FactorisationMachine(quantiles.astype(np.float32), float(np.log(share / (1 - share))),
                                   np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))
    if len(np.unique(labels)) < 2:
        return machine
    machine.vectors[:] = random.normal(0, 0.05, machine.vectors.shape)
    rows = [machine.row(s, t) for s, t in zip(slots, structures, strict=True)]
    past_w, past_v = np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32)
    batches = max(1, len(rows) // BATCH)
    for _ in range(-(-GRADIENT_STEPS // batches)):
        for batch in np.array_split(random.permutation(len(rows)), batches):
            index = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch])[:, None]
            lengths = [len(rows[i][0]) for i in batch]
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            terms = machine.vectors[index] * x
            sums = np.add.reduceat(terms, starts)
            pairs = (np.square(sums) - np.add.reduceat(np.square(terms), starts)).sum(1) / 2
            linear = np.add.reduceat(machine.weights[index] * x[:, 0], starts)
            error = 1 / (1 + np.exp(-np.clip(machine.bias + linear + pairs, -30, 30))) - labels[batch]
            pull = np.repeat(error, lengths)[:, None] / len(batch)
            used, place = np.unique(index, return_inverse=True)
            down_w = np.bincount(place, (pull * x)[:, 0], len(used)) + DECAY * machine.weights[used]
            by_term = pull * x * (np.repeat(sums, lengths, axis=0) - terms)
            down_v = np.stack([np.bincount(place, by_term[:, f], len(used)) for f in range(FACTORS)], 1)
            down_v += DECAY * machine.vectors[used]
            past_w[used] += np.square(down_w)
            past_v[used] += np.square(down_v)
            machine.weights[used] -= RATE * down_w / np.sqrt(past_w[used])
            machine.vectors[used] -= RATE * down_v / np.sqrt(past_v[used])
            machine.bias -= RATE * float(error.mean())
    return machine


def _featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [features(text) for text in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "slots": [f[0] for f in found], "structure": [f[1] for f in found]})


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` rows of ``labels`` (doc_id, quality) and their texts in ``docs`` (doc_id, text).

    The rows are the first by a hash of their id, the same in every run.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))  # bounded by sample
            .select("label", "text").mapInPandas(_featurise, "label int, slots array<int>, structure array<float>")
            .toPandas())
    width = len(features("")[1])
    structures = np.stack(rows["structure"].to_list()) if len(rows) else np.zeros((0, width), np.float32)
    order = np.lexsort([*structures.T, rows["label"]]) if len(rows) else np.empty(0, int)  # not the order of arrival
    return fit([np.asarray(rows["slots"].iloc[i], np.int32) for i in order], structures[order],
               rows["label"].to_numpy(np.float64)[order])


def score(docs: DataFrame, machine: FactorisationMachine, out: str = "score") -> DataFrame:
    """``docs`` with the quality of ``text`` (0 to 1) in place of the text."""
    kept = [c for c in docs.columns if c not in ("text", out)]
    schema = StructType([docs.schema[c] for c in kept]).add(out, "double")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(**{out: [machine.score(*features(text)) for text in batch["text"]]})

    return docs.select(*kept, "text").mapInPandas(scored, schema)


def fold(column: str, folds: int) -> Column:
    """A row's fold by the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a machine that saw no label of the held-out fold."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    machine = learn(docs, read(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    return score(docs, machine).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are good enough, with all their columns."""
    machine = learn(docs, labels)

    @F.pandas_udf("double")
    def worth(texts: pd.Series) -> pd.Series:
        return pd.Series([machine.score(*features(text)) for text in texts], dtype="float64")

    return docs.where(worth("text") >= ACCEPTED)
