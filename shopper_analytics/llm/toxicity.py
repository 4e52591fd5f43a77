"""Toxicity scores from weak supervision."""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .storage import written

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that serve as patterns.
STEMS = range(4, 9)
#: A voter speaks up if at least this share of a text's words matches its term.
LOUD = 0.005
#: Words whose weight a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000


def word_terms(word: str) -> list[str]:
    """The terms that a word matches: itself, and its beginnings written with ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def term_shares(text: str | None) -> dict[str, float]:
    """For each term, the share of the text's words that match it."""
    words = WORDS.findall((text or "").lower())
    counts: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for term in word_terms(word):
            counts[term] += n
    return {term: n / len(words) for term, n in counts.items()}


@dataclass
class LabelModel:
    """A generative model of voters that speak up for toxic texts or abstain.

    Given the class, voter j speaks up with probability ``hits[class, j]``; the
    last voter speaks where all others abstain. ``correlation`` holds how far two
    voters agree beyond what the class explains; those that speak up for the same
    text share their say accordingly.
    """

    prior: float
    hits: np.ndarray
    correlation: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, rounds: int = 30) -> LabelModel:
        """Estimate accuracies and correlations from the votes alone, by expectation maximisation."""
        votes = _with_silence(votes)
        toxic = np.where(votes[:, -1] > 0, 0.02, 0.9)
        for _ in range(rounds):
            classes = np.stack([1 - toxic, toxic])
            hits = (classes @ votes + 0.1) / (classes.sum(axis=1, keepdims=True) + 1)
            residual = votes - classes.T @ hits
            spread = np.sqrt((residual**2).sum(axis=0)) + 1e-9
            correlation = (residual.T @ residual) / np.outer(spread, spread)
            np.fill_diagonal(correlation, 1)
            model = cls(float(np.clip(toxic.mean(), 0.001, 0.999)), hits, np.clip(correlation, 0, 1))
            toxic = model._posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each row of votes belongs to a toxic text."""
        return self._posterior(_with_silence(votes))

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        agreeing = np.maximum(1, votes @ self.correlation)
        return _logistic(math.log(self.prior / (1 - self.prior)) + (votes / agreeing) @ np.log(self.hits[1] / self.hits[0]))


def _with_silence(votes: np.ndarray) -> np.ndarray:
    return np.hstack([votes, votes.sum(axis=1, keepdims=True) == 0]).astype(float)


def _logistic(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_linear(shares: np.ndarray, target: np.ndarray, penalty: float = 1e-5, steps: int = 50) -> tuple[float, np.ndarray]:
    """Intercept and weights of a ridge logistic regression on soft labels, by Newton steps."""
    rows = np.hstack([np.ones((len(shares), 1)), shares])
    ridge = np.diag([0.0, *[penalty * len(rows)] * shares.shape[1]]) + 1e-6 * np.eye(rows.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = _logistic(rows @ weights)
        change = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge, rows.T @ (target - p) - ridge @ weights)
        weights += change * min(1.0, 5 / (np.abs(change).max() + 1e-12))
    return float(weights[0]), weights[1:]


class WordWeights(dict):
    """The summed weight of the terms each word matches, worked out once a word."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = math.fsum(self.terms.get(term, 0.0) for term in word_terms(word))
        return weight


@dataclass
class ToxicityModel:
    """A linear classifier over the percentages of a text's words that match its terms."""

    intercept: float
    weights: dict[str, float]

    def scores(self, texts: pd.Series) -> np.ndarray:
        known = WordWeights(self.weights)
        logits = []
        for text in texts:
            words = WORDS.findall((text or "").lower())
            logits.append(self.intercept + 100 * sum(map(known.__getitem__, words)) / max(1, len(words)))
        return _logistic(np.array(logits))


def _loud_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        loud = [[term for term, share in term_shares(text).items() if share >= LOUD] for text in rows["text"]]
        yield pd.DataFrame({"toxic": rows["toxic"], "terms": loud})


def _voter_shares(batches: Iterator[pd.DataFrame], voters: list[str]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        shares = map(term_shares, rows["text"])
        yield pd.DataFrame({"shares": [[found.get(voter, 0.0) for voter in voters] for found in shares]})


def choose_voters(toxic_documents: list[list[str]], clean_counts: dict[str, int], most: int, least_documents: int, cover: int = 4) -> list[str]:
    """Pick terms one by one, each for the most toxic documents that fewer than ``cover`` others speak up for.

    So a group of copies can't fill the list with the words of its one text.
    """
    documents: dict[str, list[int]] = {}
    for i, found in enumerate(toxic_documents):
        for term in found:
            documents.setdefault(term, []).append(i)
    covered, chosen = np.zeros(len(toxic_documents)), []
    places = {term: np.array(ids) for term, ids in documents.items() if len(ids) >= least_documents}
    gains = {term: len(ids) for term, ids in places.items()}
    while gains and len(chosen) < most:
        term = max(gains, key=lambda t: (gains[t] - 3 * clean_counts.get(t, 0), t))
        gain = int((covered[places[term]] < cover).sum())
        if gain < gains[term]:  # out of date: gains only fall
            gains[term] = gain
            if gain < least_documents:
                del gains[term]
            continue
        del gains[term]
        if any(term.startswith(c.rstrip("*")) or c.startswith(term.rstrip("*")) for c in chosen):
            continue
        chosen.append(term)
        covered[places[term]] += 1
    return chosen


def fit_toxicity(
    labelled: DataFrame, most_documents: int = 20_000, most_voters: int = 200, precision: float = 0.7, least_documents: int = 5, id_col: str = "doc_id"
) -> ToxicityModel:
    """Fit a classifier on texts labelled by voters.

    ``labelled`` has unique ids, ``text`` and ``toxic`` (0 or 1); about
    ``most_documents`` of its rows are used, chosen by a hash of the id, so that
    a large group of copies is sampled like other rows.

    1. Voters: words (a lexicon) and word beginnings (patterns) that speak up in
       at least ``least_documents`` documents, of which at least the share
       ``precision`` is labelled toxic (``choose_voters``).
    2. A ``LabelModel`` gives each document a probability from its votes alone.
    3. A logistic regression learns these probabilities from how much of a text
       each term makes up.

    Without labels or voters the model scores every text about 0.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select(F.col(id_col).alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_documents / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = written(labelled.where(chosen).select("text", "toxic"), "toxicity-sample")
    loud = written(sample.mapInPandas(_loud_terms, "toxic int, terms array<string>"), "loud-terms")
    counts = loud.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    precise = written(counts.where((F.col("toxic") >= least_documents) & (F.col("toxic") >= precision * F.col("n"))), "precise-terms")
    clean = {row["term"]: row["n"] - row["toxic"] for row in precise.collect()}
    toxic = [[term for term in row["terms"] if term in clean] for row in loud.where("toxic = 1").select("terms").toLocalIterator()]
    voters = choose_voters(toxic, clean, most_voters, least_documents)
    if not voters:
        return ToxicityModel(-30.0, {})
    rows = sample.mapInPandas(functools.partial(_voter_shares, voters=voters), "shares array<float>").toPandas()
    shares = np.stack(rows["shares"].to_list()).astype(float)
    probability = LabelModel.fit(shares >= LOUD)
    intercept, weights = fit_linear(100 * shares, probability.posterior(shares >= LOUD))
    return ToxicityModel(intercept, dict(zip(voters, map(float, weights), strict=True)))


def _scored(batches: Iterator[pd.DataFrame], model: ToxicityModel) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"doc_id": rows["doc_id"], "score": model.scores(rows["text"])})


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every document, from its whole text: the higher, the likelier toxic.

    Null and empty texts have no terms and get the classifier's base score.
    Repeated rows are scored each; an empty table gives no rows.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return bodies.mapInPandas(functools.partial(_scored, model=model), bodies.select("doc_id", F.lit(0.0).alias("score")).schema)
