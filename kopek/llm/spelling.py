"""Group the words of a corpus with their spelling variants."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.llm.simhash import LOWER_CASE
from kopek.operators.storage import checkpointed, stored

LETTERS = "a-zÀ-ÿ"
WORDS_AT_ONCE = 1 << 18
# Letters fall into classes by their code point, and each class into groups.
CLASSES = 5
GROUPS = 4
LEVELS = CLASSES * GROUPS
LEAF = 8
# Words are dealt over tasks by the sum of their class counts times powers of STEP, cut to 60 bits.
STEP = 1024
BRANCH_BITS = (1 << 60) - 1
TRIE_WORDS = 50_000


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts.

    Words are the longest runs of Latin letters (a-z and U+00C0 to U+00FF) with A-Z
    lower-cased.  Words of fewer than ``least_letters`` letters or
    ``least_count`` occurrences are left out.  Null texts have no words.
    """
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    lower = text.as_buffer().to_pybytes().translate(LOWER_CASE).decode(errors="replace")
                    counts.update(word.findall(lower))
                    if len(counts) > WORDS_AT_ONCE:
                        yield flush()
        yield flush()

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how many of its letters fall in each letter group, the groups of a class side by side."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    group = letters % CLASSES * GROUPS + letters // CLASSES % GROUPS
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(owner * LEVELS + group, minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one replaced letter, or one more in ``long``, makes the words equal; ``short`` is no longer than ``long``."""
    if len(long) - len(short) > 1 or short == long:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


class FrequencyTrie:
    """Words arranged by how many letters of each group they hold, one group per level.

    Entries are (letter counts, word, number).  A branch ends where few words are left.
    """

    def __init__(self, entries: list[tuple[list[int], str, int]]):
        self.root = self._arrange(entries, 0)

    def _arrange(self, entries: list, level: int) -> dict | list:
        if len(entries) <= LEAF or level == LEVELS:
            return entries
        branches: dict = {}
        for entry in entries:
            branches.setdefault(entry[0][level], []).append(entry)
        return {count: self._arrange(part, level + 1) for count, part in branches.items()}

    def near(self, counts: list[int], word: str) -> list[tuple[str, int]]:
        """The words one edit away from ``word``, with their numbers; of each pair, only one word finds the other.

        One edit adds at most one letter and takes at most one away.  The search
        goes down to all words whose counts allow that, with a surplus of one
        and then a deficit of one to spend on the way, and compares the words there.
        So the longer word of a pair is found, or that with more letters
        in the first group that differs, or else the later one.
        """
        found = []
        size = len(word)
        # The edit spares the first or the last half of the word.
        head, tail = word[: size // 2], word[size // 2 :]
        stack = [(self.root, 0, 1, 0)]
        while stack:
            node, level, surplus, deficit = stack.pop()
            if isinstance(node, list):
                for others, other, n in node:
                    if other.startswith(head) or other.endswith(tail):
                        later = len(other) > size or len(other) == size and (others, other) > (counts, word)
                        if later and one_edit_apart(word, other):
                            found.append((other, n))
                continue
            count = counts[level]
            level += 1
            if count in node:
                stack.append((node[count], level, surplus, deficit))
            if surplus and count + 1 in node:
                stack.append((node[count + 1], level, 0, 1))
            if deficit and count - 1 in node:
                stack.append((node[count - 1], level, 0, 0))
        return found


def _with_branch(words: DataFrame) -> DataFrame:
    """``words`` with ``branch``, a number made of their letter counts by class."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = STEP ** np.arange(CLASSES)
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist()).reshape(-1, CLASSES, GROUPS).sum(2)
            branch = pa.array(counts @ steps & BRANCH_BITS, pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, branch], ["word", "n", "branch"])

    return words.select("word", "n").mapInArrow(place, "word string, n long, branch long")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each branch, whose rows come together: first the words to find, then those that look."""
    at, entries, trie = None, [], None
    for batch in batches:
        branches, chunks, looking, words, numbers = (column.to_pylist() for column in batch.columns)
        found: list[tuple[str, str, int]] = []
        for *key, looks, word, n, counts in zip(branches, chunks, looking, words, numbers, letter_counts(words).tolist()):
            if key != at:
                at, entries, trie = key, [], None
            if not looks:
                entries.append((counts, word, n))
                continue
            trie = trie or FrequencyTrie(entries)
            for near, near_n in trie.near(counts, word):
                found += [(word, near, near_n), (near, word, n)]
        columns = zip(*found) if found else ([], [], [])
        types = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` and their number ``n``; each pair comes in both directions.
    Every word looks into the branches of the trie that one edit can reach.
    A branch with more than ``TRIE_WORDS`` words is dealt over several tries, and each is searched.
    """
    placed = stored(_with_branch(words), "words")
    branches = placed.groupBy("branch").agg(F.ceil(F.count("*") / TRIE_WORDS).cast("int").alias("chunks"))
    branches = stored(branches, "branches")
    steps = [STEP**i for i in range(CLASSES)]
    reach = [0, *steps, *(more - less for more, less in combinations(steps, 2))]  # surplus first, as in the trie
    chunk = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    kept = placed.join(branches, "branch").select("branch", chunk.alias("chunk"), F.lit(False).alias("looks"), "word", "n")
    visited = F.array(*[(F.col("branch") + step).bitwiseAND(BRANCH_BITS) for step in reach])
    looking = (
        placed.select("word", "n", F.explode(visited).alias("branch"))
        .join(branches, "branch")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("branch", "chunk", F.lit(True).alias("looks"), "word", "n")
    )
    ordered = kept.union(looking).repartition("branch", "chunk").sortWithinPartitions("branch", "chunk", "looks")
    return ordered.mapInArrow(_search, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word.

    Each round doubles the steps taken.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        further = checkpointed(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of every word that looks like a variant of a more frequent one.

    ``words`` has distinct ``word`` and their number ``n`` (see :func:`word_counts`).
    Words are near if one inserted, deleted or replaced letter separates them.  A
    word's ``form`` is its most frequent near word (ties: the first by code
    point) if that is at least ``times`` (more than 1) as frequent, else null.  ``root`` is where a
    chain of forms ends, or the word itself.  ``n_near`` is the number of near words and
    ``form_n`` the form's ``n``.  Words without near words stay; no words give no rows.
    """
    words = checkpointed(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= F.col("n") * times
    variants = checkpointed(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _last_forms(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
