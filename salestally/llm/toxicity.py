"""Toxicity scores from weak supervision: many voters, a generative label model and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestally.llm.tables import bounded_sample, held_out, id_and_text, read

#: Labelled documents of each class that voters are chosen and a model is fitted on.
DOCS_PER_CLASS = 5000
#: A stem votes if it is long enough, stands in enough of the toxic documents, and this share of the documents with it is toxic.
STEM_LENGTHS, LEAST_SHARE, LEAST_DOCS, LEAST_PRECISION = range(3, 9), 0.02, 5, 0.9
STEMS = 100
TOXIC = 0.7

#: Common English insults; stems of words in the labelled documents join them.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "bastard", "bitch", "asshole", "retard")
#: Patterns that attack someone, each with a string that every match holds.
PATTERNS = (
    ("shut up", r"\bshut up\b"),
    ("hate ", r"\b(?:i|we) hate (?:you|them|all)\b"),
    ("kill ", r"\bkill (?:you|them|him|her)\b"),
    ("go to hell", r"\bgo to hell\b"),
    ("fuck", r"\b(?:mother)?fuck"),
)

_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel:
    """Voters and the weights of a linear classifier over them."""

    def __init__(self, stems: list[str], weights: np.ndarray, bias: float) -> None:
        self.stems, self.weights, self.bias = stems, weights, bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(vote(texts, self.stems) @ self.weights + self.bias, -30, 30)))


def vote(texts: list[str | None], stems: list[str]) -> np.ndarray:
    """1 where a voter finds a word with its stem, or its pattern, in a text (voters: the stems, then the patterns)."""
    column = {stem: i for i, stem in enumerate(stems)}
    lengths = sorted({len(stem) for stem in stems})
    out = np.zeros((len(texts), len(stems) + len(PATTERNS)), np.uint8)
    for row, text in enumerate(texts):
        low = (text or "").lower()
        words = set(_WORD.findall(low))
        for length in lengths:
            for stem in column.keys() & {word[:length] for word in words}:
                out[row, column[stem]] = 1
        for i, (held, pattern) in enumerate(PATTERNS, len(stems)):
            out[row, i] = held in low and re.search(pattern, low) is not None
    return out


def label_model(votes: np.ndarray, start: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability that each document is toxic, from the agreement of its voters.

    ``start`` is the first guess of these probabilities, ``prior`` the share of toxic documents.

    A two-class model fitted by expectation maximisation: each voter has a rate
    of firing in either class. Voters that fire together more than their class
    rates explain are correlated; each one's evidence is divided by the number
    of voters that it repeats, so that copies of one clue don't count as many.
    """
    seen = votes.astype(float)
    toxic = start
    for _ in range(rounds):
        high, low = ((share @ seen + 0.01) / (share.sum() + 1) for share in (toxic, 1 - toxic))
        high, low = np.clip(high, 1e-4, 1 - 1e-4), np.clip(low, 1e-4, 1 - 1e-4)
        left = seen - np.outer(toxic, high) - np.outer(1 - toxic, low)
        spread = np.sqrt((left**2).sum(axis=0)) + 1e-9
        related = np.clip(left.T @ left / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, np.where(related > 0.3, related, 0).sum(axis=1))
        logit = np.log(prior / (1 - prior)) + seen @ (weight * np.log(high / low)) + (1 - seen) @ (weight * np.log((1 - high) / (1 - low)))
        before, toxic = toxic, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(toxic - before).max() < 1e-4:
            break
    return toxic


def linear_classifier(x: np.ndarray, target: np.ndarray, ridge: float = 0.05, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def choose_stems(rows: DataFrame, toxic_docs: int, clean_weight: float) -> list[str]:
    """Word stems of ``rows(text, toxic)`` that mark toxic documents, the widest first, none of them a start of another.

    A clean document counts as ``clean_weight`` toxic ones, which undoes the sampling by class.
    """

    def stems_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                words = set(_WORD.findall(text.lower()))
                count[toxic].update({word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n})
            for toxic in (0, 1):
                yield pa.record_batch(
                    {"stem": pa.array(list(count[toxic]), pa.string()), "clean": pa.array([n * (1 - toxic) for n in count[toxic].values()], pa.int64()), "bad": pa.array([n * toxic for n in count[toxic].values()], pa.int64())}
                )

    found = rows.mapInArrow(stems_of, "stem string, clean long, bad long").groupBy("stem").agg((F.sum("clean") * clean_weight).alias("clean"), F.sum("bad").alias("bad"))
    found = found.where((F.col("bad") >= max(LEAST_DOCS, LEAST_SHARE * toxic_docs)) & (F.col("bad") >= LEAST_PRECISION * (F.col("bad") + F.col("clean"))))
    best = found.orderBy(F.desc(F.col("bad") - 2 * F.col("clean")), F.desc(F.length("stem")), "stem").limit(20 * STEMS)
    chosen: list[str] = []
    for row in best.collect():
        if len(chosen) < STEMS and not any(s.startswith(row["stem"]) or row["stem"].startswith(s) for s in chosen):
            chosen.append(row["stem"])
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on about ``DOCS_PER_CLASS`` documents of each value of ``toxic`` in ``labels(doc_id, toxic)``.

    The labels choose which word stems become voters. They are a voter
    themselves, as fallible as the others; the classifier, which doesn't see
    them, learns from the label model's posteriors. Without labels of both
    classes the built-in insults and patterns vote alone.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(labels, "toxic", DOCS_PER_CLASS)
    # The sample holds about DOCS_PER_CLASS ids of each class at any size of the corpus, so all tasks get it and no text is moved.
    rows = id_and_text(docs).where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    every, used = ({r["toxic"]: r["count"] for r in x.groupBy("toxic").count().collect()} for x in (labels, rows))
    stems = choose_stems(rows, used[1], every[0] / used[0] / (every[1] / used[1])) if len(used) == 2 else []
    stems += [word for word in INSULTS if not any(word.startswith(s) for s in stems)]

    def votes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.column_stack([vote(batch["text"].to_pylist(), stems), batch["toxic"].to_numpy().astype(np.uint8)])
            same = Counter(v.tobytes() for v in votes)
            yield pa.record_batch({"votes": pa.array(list(same), pa.binary()), "n": pa.array(list(same.values()), pa.int64())})

    counted = rows.mapInArrow(votes_of, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    # Each voter is also seen once firing alone and agreeing with the label, so that one without any document keeps its meaning.
    alone = np.eye(len(stems) + len(PATTERNS) + 1, dtype=np.uint8)
    alone[:, -1] = 1
    votes = np.vstack([alone, np.zeros_like(alone), *[np.tile(np.frombuffer(r["votes"], np.uint8), (r["n"], 1)) for r in counted]])
    labelled = votes[:, -1]
    posterior = label_model(votes, np.where(labelled > 0, 0.95, 0.05), min(0.9, max(0.1, labelled.mean())))
    weights, bias = linear_classifier(votes[:, :-1], posterior)
    return ToxicityModel(stems, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row, from its whole text alone; null and empty texts get the score of clean ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.scores(batch["text"].to_pylist()))})

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
