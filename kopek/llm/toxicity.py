"""Toxicity scores from a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.labelled import fit_logistic, labelled_sample
from kopek.sources.tables import read_table

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
# As 1, ! and | stand for both i and l, these two are one letter.  Signs become capitals, for they
# may also be what they are: a word can start or end at one.
LOOK_ALIKE = dict(
    zip("авекмнорстухіјѕԁһӏοαειντυρκχl01345789@$€!|", "abekmhopctyxijsdhioaeivtupkxioieastbgASEII", strict=True)
)
SIGNS = "AEIS"
EDGES = " " + SIGNS
SHORTEST, LONGEST = 4, 12  # letters of a word's beginning in the lexicon
WHOLE = 3  # letters of the words that are in the lexicon as a whole, as too many others begin like them
# Log-likelihood that an entry needs, so that none of a million word beginnings gets in by chance.
EVIDENCE = 20
TWO_WORDS = re.compile("([^ ]+)(?: +([^ ]+))?")


class Fold(dict):
    """Translation table to look-alike letters, in capitals for signs, with all else as spaces."""

    def __missing__(self, code: int) -> str:
        letter = chr(code - 0xFEE0 if 0xFF01 <= code <= 0xFF5E else code).lower()
        letter = LOOK_ALIKE.get(letter, letter)
        self[code] = letter if len(letter) == 1 and letter.isalpha() else " "
        return self[code]


FOLD = Fold()


def fold(text: str | None) -> str:
    """``text`` as the lexicon sees it, with a space on either side."""
    return f" {(text or '').translate(FOLD)} "


def word_before(folded: str, start: int) -> str:
    """The whole word before the one at ``start``, without the signs that may precede the latter."""
    while folded[start - 1] in SIGNS:
        start -= 1
    end = start
    while end and folded[end - 1] == " ":
        end -= 1
    return folded[folded.rfind(" ", 0, end) + 1 : end]


@dataclass
class ToxicityModel:
    """Beginnings of toxic words with their weights, harmless phrases, and the scale of the score.

    Terms of up to three letters stand for whole words.
    """

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, ...] = (-30.0, 0.0, 0.0)

    def matcher(self) -> Matcher:
        """The matcher of this model, built once per copy of it."""
        if "_matcher" not in self.__dict__:
            self._matcher = Matcher(self)
        return self._matcher

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_matcher"}


class Matcher:
    """Finds all terms and exceptions of a model in one pass over a text."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for phrase in model.exceptions:
            letters = fold(phrase).lower().strip()
            starts = [0, *(i + 1 for i, c in enumerate(letters) if c == " ")]
            self._automaton.add_word(letters, (phrase, len(letters), True, starts))
        for term in model.terms:
            letters = fold(term).lower().strip()
            self._automaton.add_word(letters, (term, len(letters), len(letters) <= WHOLE, None))
        self._automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[int, str]]:
        """Start and term of each match at the start of a word that is not inside an exception."""
        if not len(self._automaton):
            return []
        found, harmless = [], set()
        for end, (entry, length, whole, starts) in self._automaton.iter(folded.lower()):
            first = end - length + 1
            if folded[first - 1] not in EDGES or whole and folded[end + 1] not in EDGES:
                continue
            if starts is None:
                found.append((first, entry))
            else:
                harmless.update(first + start for start in starts)
        return [hit for hit in found if hit[0] not in harmless]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """A constant, the weight of the distinct terms found, and that weight by length."""
        folded = fold(text)
        weight = sum(self._model.terms[term] for term in {term for _, term in self.hits(folded)})
        return 1.0, math.log1p(weight), weight / math.sqrt(len(folded))

    def score(self, text: str | None) -> float:
        z = sum(a * b for a, b in zip(self._model.scale, self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _beginnings(folded: str) -> set[str]:
    """What a lexicon could hold of a text: beginnings of its words, and its words of three letters."""
    found = set()
    for word in set(folded.split()):
        letters = word.lower()
        starts = [0] if letters == word else [0, *(i + 1 for i, c in enumerate(word) if c in SIGNS)]
        for start in starts:
            end = start + WHOLE
            if len(word) == end or len(word) > end and word[end] in SIGNS:
                found.add(letters[start:end])
            found.update(letters[start:n] for n in range(start + SHORTEST, min(len(word), start + LONGEST) + 1))
    return found


def _count_per_label(sample: DataFrame, entries_of) -> DataFrame:
    """In how many toxic and other documents each entry of ``entries_of(folded text)`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[int(label == 1)].update(entries_of(fold(text.as_py())))
        entries = [*(counts[0] | counts[1])]
        for at in range(0, len(entries), 50_000):
            part = entries[at : at + 50_000]
            columns = [pa.array(part), *(pa.array([c[e] for e in part], pa.int64()) for c in reversed(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["entry", "toxic", "other"])

    counted = sample.select("text", "label").mapInArrow(count, "entry string, toxic long, other long")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_docs: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn the lexicon from at most ``max_docs`` labelled documents.

    Terms are beginnings of words, and whole words of three letters, that are far more
    common in toxic documents than in others, weighted by the logarithm of that ratio; of overlapping
    beginnings the most telling one stays.  A term together with the word
    before or behind it becomes an exception if the pair is found in several
    harmless documents and no toxic one.  The evidence alone decides what the lexicon
    holds; its size is bounded by that of the sample.  Without toxic labels the model scores every text 0.
    """
    rows = docs.select(id_col, F.col(text_col).alias("text"))
    sample = labelled_sample(rows, labels, label_col, max_docs, id_col)
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel()

    least = max(3, toxic // 100)
    common = _count_per_label(sample.where("label = 1"), _beginnings).where(F.col("toxic") >= least)
    # Most beginnings that common in toxic documents are so in all; a second look counts them there.
    common = {row["entry"] for row in common.select("entry").collect()}
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1)))
    ranked = (
        _count_per_label(sample, lambda folded: _beginnings(folded) & common)
        .withColumn("weight", ratio)
        .where((F.col("weight") > 2) & (F.col("toxic") * F.col("weight") > EVIDENCE))
        .orderBy(F.desc(F.col("toxic") * F.col("weight")), "entry")
        .collect()
    )
    terms: dict[str, float] = {}
    inner: set[str] = set()  # beginnings of the terms
    for row in ranked:
        entry = row["entry"]
        if entry not in inner and not any(entry[:n] in terms for n in range(SHORTEST, len(entry))):
            terms[entry] = row["weight"]
            inner.update(entry[:n] for n in range(SHORTEST, len(entry)))

    plain = ToxicityModel(terms)

    def pairs(folded: str) -> set[str]:
        found = set()
        for start, _ in plain.matcher().hits(folded):
            word, behind = TWO_WORDS.match(folded, start).groups()
            before = word_before(folded, start)
            phrases = [f"{word} {behind}".rstrip(EDGES)] * bool(behind) + [f"{before} {word}".strip(EDGES)] * bool(before)
            found.update(phrase.lower() for phrase in phrases if " " in phrase)
        return found

    harmless = _count_per_label(sample, pairs).where("toxic = 0 and other >= 3")
    exceptions = [row["entry"] for row in harmless.orderBy("entry").collect()]
    model = ToxicityModel(terms, exceptions)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = model.matcher()
        for batch in batches:
            rows = [(*own.features(text), label) for text, label in zip(batch["text"], batch["label"])]
            yield pd.DataFrame(rows, columns=["a", "b", "c", "label"])

    table = sample.select("text", "label").mapInPandas(measured, "a double, b double, c double, label double").toPandas()
    values = table.to_numpy()
    model.scale = tuple(fit_logistic(values[:, :3], values[:, 3]).tolist())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; likelier toxic texts score higher.

    A null or empty text scores as one without any lexicon entry.  Each row is
    scored alone, so repeated rows and table size do not matter.  A column
    already named ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = model.matcher()
        for texts in batches:
            yield pd.Series([matcher.score(text) for text in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def toxicity_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return with_toxicity(docs, model, score_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
