"""Quality scores of documents from a factorisation machine."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.labelled import labelled_sample
from kopek.sources.tables import read_table

BUCKETS = 1024
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
PUNCTUATION = b".,;:!?'\"()-"
STATISTICS = 13


def document_features(text: str | None) -> tuple[np.ndarray, list[float]]:
    """Shares of hashed words in a whole text, and statistics of its structure."""
    data = (text or "").encode("utf-8", "replace")
    counts = Counter(data.lower().split())
    total, size = max(1, counts.total()), max(1, len(data))
    number = np.fromiter(counts.values(), np.float64, len(counts))
    bucket = np.fromiter((zlib.crc32(word) % BUCKETS for word in counts), np.int64, len(counts))
    words = np.sqrt(np.bincount(bucket, number, BUCKETS) / total)
    share = [1 - len(data.translate(None, some)) / size for some in (UPPER, DIGITS, SIGNS, PUNCTUATION, b"|")]
    lines = Counter(line for line in data.split(b"\n") if line)
    statistics = [
        *share,
        math.log1p(len(data)),
        size / total,
        len(counts) / total,
        number.max(initial=0) / total,
        len(lines) / total,
        1 - len(lines) / max(1, lines.total()),
        counts[b"|"] / total,
        len(re.findall(rb"[^\w\s.,;:!?\x80-\xff]{2,}", data)) / total,
    ]
    return words, statistics


@dataclass
class FactorisationMachine:
    """A logistic model with pairwise interactions of low rank.

    The interactions of all pairs of features cost one pass over the features:
    their sum is half of (sum of v x) squared minus the sum of (v x) squared.
    """

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self, features: np.ndarray) -> np.ndarray:
        """Words as they are; statistics and metadata centred, and cut off at four deviations."""
        rest = np.clip((features[:, BUCKETS:] - self.mean) / self.spread, -4, 4)
        return np.hstack([features[:, :BUCKETS], rest])

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(1) / 2
        return self.bias + x @ self.linear + pairs

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.scaled(features)), -30, 30)))


def fit_factorisation_machine(
    features: np.ndarray, labels: np.ndarray, rank: int = 8, epochs: int = 30, penalty: float = 1e-3, seed: int = 0
) -> FactorisationMachine:
    """Fit by minibatch gradient steps with adaptive rates (Adam)."""
    rng = np.random.default_rng(seed)
    rest = features[:, BUCKETS:]
    rate = min(max(labels.mean(), 0.001), 0.999)
    model = FactorisationMachine(
        math.log(rate / (1 - rate)),
        np.zeros(features.shape[1]),
        rng.normal(0, 0.01, (features.shape[1], rank)),
        rest.mean(0),
        rest.std(0) + 1e-6,
    )
    moments = [[0.0, 0.0] for _ in range(3)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            x = model.scaled(features[rows].astype(np.float64))
            error = (1 / (1 + np.exp(-np.clip(model.margin(x), -30, 30))) - labels[rows]) / len(rows)
            inner = x @ model.factors
            slopes = (
                error.sum(),
                x.T @ error + penalty * model.linear,
                x.T @ (error[:, None] * inner) - ((x**2).T @ error)[:, None] * model.factors + penalty * model.factors,
            )
            step += 1
            changes = []
            for moment, slope in zip(moments, slopes):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                scale = np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8
                changes.append(0.01 * moment[0] / (1 - 0.9**step) / scale)
            model.bias -= changes[0]
            model.linear -= changes[1]
            model.factors -= changes[2]
    return model


def _feature_rows(texts: pd.Series, metadata: Sequence[pd.Series]) -> np.ndarray:
    rows = np.zeros((len(texts), BUCKETS + STATISTICS + len(metadata)), np.float32)
    for i, text in enumerate(texts):
        words, statistics = document_features(text)
        rows[i, :BUCKETS] = words
        rows[i, BUCKETS : BUCKETS + STATISTICS] = statistics
    for j, values in enumerate(metadata):
        numbers = pd.to_numeric(values, errors="coerce").fillna(0).clip(-1e15, 1e15)
        rows[:, BUCKETS + STATISTICS + j] = np.sign(numbers) * np.log1p(np.abs(numbers))
    return rows


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    max_docs: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorisationMachine | None:
    """Fit on the features of at most ``max_docs`` labelled documents (about 20 MB on the driver).

    ``metadata_cols`` are numeric columns of ``docs``; nulls in them count as 0.
    Without labels there is no model.
    """
    rows = docs.select(id_col, F.col(text_col).alias("text"), *(F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata_cols)))
    sample = labelled_sample(rows, labels, label_col, max_docs, id_col)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = _feature_rows(batch["text"], [batch[f"m{i}"] for i in range(len(metadata_cols))])
            yield pd.DataFrame({"label": batch["label"], "features": [row.tobytes() for row in features]})

    table = sample.mapInPandas(measured, "label int, features binary").toPandas()
    if table.empty:
        return None
    features = np.frombuffer(b"".join(table["features"]), np.float32).reshape(len(table), -1)
    return fit_factorisation_machine(features, table["label"].to_numpy(np.float64))


def with_quality(
    docs: DataFrame,
    model: FactorisationMachine | None,
    metadata_cols: Sequence[str] = (),
    text_col: str = "text",
    score_col: str = "quality",
) -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; better texts score higher.

    A null text scores like an empty one, from the metadata and a length of 0.
    Without a model every score is 0.5.  Each row is scored alone, so repeated rows and
    table size do not matter.  A column already named ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for rows in batches:
            scores = np.full(len(rows), 0.5)
            for at in range(0, len(rows) if model else 0, 500):
                text, *metadata = (values for _, values in rows.iloc[at : at + 500].items())
                scores[at : at + 500] = model.score(_feature_rows(text, metadata))
            yield pd.Series(scores)

    columns = [F.col(text_col).alias("text"), *(F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata_cols))]
    return docs.withColumn(score_col, score(F.struct(*columns)))


def quality_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_quality(docs, read_table(spark, root, "labels").where(~held_out), metadata_cols=["n_chars"])
    return with_quality(docs, model, ["n_chars"], score_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
