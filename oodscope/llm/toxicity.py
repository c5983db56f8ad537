"""Toxic documents by a chain of linear classifiers.

Label categories are predicted one after the other: each category's model reads
which words and beginnings of words a whole text holds (so that it knows a word in
all its forms) and the probabilities of the categories before it.
While training, those probabilities come from models that haven't seen the
document (out of fold), so that later models learn how far to trust earlier ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from oodscope.config import checkpoint_dir
from oodscope.llm.texts import slabs

# The chain's categories, columns of the labels; the last one decides.
CATEGORIES = ("quality", "toxic")
# Labelled documents that the models are fitted on, at most.
FIT_DOCUMENTS = 10_000
# The words and beginnings that the models choose from: those held by this many of the
# documents, and by the most unexpected number of any category's.
MIN_DOCUMENTS = 4
TERMS = 1000
# Letters of a word's beginnings.
BEGINNINGS = range(4, 8)
FOLDS = 3
STEPS = 100
# Weight of the penalty on absolute coefficients, which leaves only telling words.
PENALTY = 2.0
# Documents whose last category is at least this likely are rejected.
THRESHOLD = 0.5
# Distinct words whose telling terms a Python worker remembers.
MEMO_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The distinct lower-cased words of a whole text."""
    found: set[str] = set()
    for part in slabs(text or ""):
        found.update(_WORD.findall(part.lower()))
    return found


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


@dataclass
class Linear:
    """A logistic model over held words and earlier categories' probabilities."""
    bias: float
    words: np.ndarray
    earlier: np.ndarray

    def __call__(self, sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(self.bias + sums + earlier @ self.earlier)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Held:
    """Which words each document holds: documents' and words' numbers, pair by pair."""
    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def fit(self, y: np.ndarray, earlier: np.ndarray, use: np.ndarray) -> Linear:
        """Proximal gradient steps with a step size for each coefficient, over the documents marked in `use`."""
        width = self.n_columns + 1 + earlier.shape[1]
        w, squares, penalty = np.zeros(width), np.full(width, 1e-8), np.r_[np.full(self.n_columns, PENALTY), 0, earlier[0] * 0]
        base = np.clip(y[use].mean() if use.any() else 0.5, 1e-3, 1 - 1e-3)
        w[self.n_columns] = np.log(base / (1 - base))
        for _ in range(STEPS):
            model = Linear(w[self.n_columns], w[:self.n_columns], w[self.n_columns + 1:])
            error = np.where(use, model(self.sums(model.words), earlier) - y, 0.0)
            slope = np.r_[np.bincount(self.columns, error[self.rows], self.n_columns), error.sum(), error @ earlier]
            squares += slope ** 2
            step = 0.5 / np.sqrt(squares)
            w -= step * slope
            w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
        return Linear(w[self.n_columns], w[:self.n_columns], w[self.n_columns + 1:])


@dataclass
class Chain:
    """Fitted models in order: the terms' coefficients in each, and each one's bias and weights of earlier categories."""
    terms: dict[str, np.ndarray]
    models: list[tuple[float, np.ndarray]]

    def __post_init__(self):
        self.telling: dict[str, tuple[str, ...]] = {}  # of words seen so far

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """One row for each text, one column for each category."""
        sums = np.array([self._sums(t) for t in texts]).reshape(-1, len(self.models))
        out = np.zeros((len(sums), 0))
        for k, (bias, earlier) in enumerate(self.models):
            out = np.c_[out, _sigmoid(bias + sums[:, k] + out @ earlier)]
        return out

    def _sums(self, text: str | None) -> np.ndarray:
        if len(self.telling) > MEMO_WORDS:
            self.telling.clear()
        held: set[str] = set()
        for word in words_of(text):
            if (found := self.telling.get(word)) is None:
                found = self.telling[word] = tuple(t for t in terms_of(word) if t in self.terms)
            held.update(found)
        return sum((self.terms[t] for t in held), np.zeros(len(self.models)))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, limit: int = FIT_DOCUMENTS) -> Chain:
    """Fit the chain on the texts of `docs` (doc_id, text) whose doc_id has 0 or 1 for each category in `labels`.

    A doc_id that is labelled repeatedly has the largest value of each category. Null texts and
    categories are left out. Repeated texts count once, with the labels of their smallest doc_id. If there are more than
    `limit`, those with the smallest text hashes are used; only their texts are read as
    texts, all others as hashes. Without any, every probability is one half.
    """
    checkpoint_dir(docs.sparkSession)
    h = F.xxhash64("text")
    labelled = labels.groupBy("doc_id").agg(F.array(*(F.max(c).cast("double") for c in categories)).alias("y"))
    hashed = docs.where("text is not null").select("doc_id", h.alias("h")).join(labelled.where("forall(y, v -> v is not null)"), "doc_id")
    picked = (hashed.groupBy("h").agg(F.min(F.struct("doc_id", "y")).alias("first")).orderBy("h").limit(limit)
              .select("h", "first.doc_id", "first.y").checkpoint())
    terms = F.pandas_udf(lambda texts: texts.map(lambda t: sorted({x for w in words_of(t) for x in terms_of(w)})),
                         ArrayType(StringType()))
    # At most `limit` ids and labels are broadcast.
    texts = docs.select("doc_id", "text", h.alias("h")).join(F.broadcast(picked), ["doc_id", "h"]).dropDuplicates(["h"])
    sample = texts.select("h", "y", terms("text").alias("terms")).checkpoint()
    Y = np.array([r.y for r in sample.select("h", "y").orderBy("h").collect()]).reshape(-1, len(categories))
    if not len(Y):
        return Chain({}, [(0.0, np.zeros(k)) for k in range(len(categories))])
    chosen = _telling_terms(sample, Y.mean(0))
    held = (sample.select("h", F.array_intersect("terms", F.lit(chosen).cast("array<string>")).alias("terms"))
            .orderBy("h").select("terms").toArrow()["terms"].combine_chunks())
    X = Held(np.repeat(np.arange(len(Y)), np.diff(held.offsets.to_numpy())),
             pc.index_in(held.flatten(), pa.array(chosen, pa.string())).to_numpy(zero_copy_only=False), len(Y), len(chosen))
    fold, earlier, fitted = np.arange(len(Y)) % FOLDS, np.zeros((len(Y), 0)), []
    for k in range(len(categories)):
        fitted.append(X.fit(Y[:, k], earlier, np.ones(len(Y), bool)))
        if k + 1 < len(categories):
            unseen = np.zeros(len(Y))
            for f in range(FOLDS):
                model = X.fit(Y[:, k], earlier, fold != f)
                unseen[fold == f] = model(X.sums(model.words), earlier)[fold == f]
            earlier = np.c_[earlier, unseen]
    return Chain({t: np.array([m.words[i] for m in fitted]) for i, t in enumerate(chosen) if any(m.words[i] for m in fitted)},
                 [(m.bias, m.earlier) for m in fitted])


def _telling_terms(sample: DataFrame, shares: np.ndarray) -> list[str]:
    """The terms whose documents have the most unexpected number of positives in any category."""
    counts = sample.select(F.explode("terms").alias("term"), "y").groupBy("term").agg(
        F.count("*").alias("n"), *(F.sum(F.col("y")[k]).alias(f"y{k}") for k in range(len(shares))))
    surprise = F.greatest(F.lit(0.0), *((F.col(f"y{k}") - F.col("n") * float(p)) ** 2 / (F.col("n") * float(p * (1 - p) + 1e-6))
                                        for k, p in enumerate(shares)))
    return [r.term for r in counts.where(F.col("n") >= MIN_DOCUMENTS).orderBy(surprise.desc(), "term").limit(TERMS).collect()]


def with_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """`docs` with `toxicity`, an array of each category's probability; null texts count as empty."""
    known = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("array<double>")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(list(known.value.probabilities(texts)))
    return docs.withColumn("toxicity", predict("text"))


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the documents that the chain, fitted on `labels`, finds toxic.

    Rows are judged by their text alone, null texts as empty ones, and repeated rows alike. All columns
    stay as they are, whatever their names. An empty table gives an empty result.
    """
    names = docs.columns
    judged = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), fit_chain(docs, labels))
    return judged.where(F.element_at("toxicity", -1) < threshold).select(*(F.col("row")[c].alias(c) for c in names))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality and toxic, and whether it is taken as toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    chain = fit_chain(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (with_toxicity(docs.select("doc_id", "text"), chain)
            .select("doc_id", F.col("toxicity")[0].alias("quality"), F.col("toxicity")[1].alias("toxicity"),
                    (F.col("toxicity")[1] >= THRESHOLD).alias("toxic")))
