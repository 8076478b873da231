"""Count the tokens of texts for a sentencepiece BPE vocabulary, without encoding them."""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.sources.tables import read_table

SPACE = "▁"  # how sentencepiece vocabularies write a space
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KNOWN_WORDS = 500_000  # per Python worker; about 60 MB
KNOWN_LENGTH = 40


class TokenCounter:
    """Counts the tokens that a sentencepiece BPE model gives a text.

    A merge never joins two words, since no piece holds a space after another
    character, so each word is counted on its own and common words only once
    per worker.  Within a word, a heap holds the adjacent pairs that form a
    piece.  The pair of the best rank (leftmost on a tie) merges and leaves
    the linked list one symbol shorter.  The count is the number of symbols at
    the start minus the merges.  A character outside the vocabulary counts as
    its UTF-8 bytes.
    """

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._rank = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self._rank):
            raise ValueError("this vocabulary has pieces that span words")
        self._byte_fallback = any(model.is_byte(i) for i in range(model.get_piece_size()))
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of one whole text; special strings in it are ordinary text."""
        text = self._model.normalize(text)
        if not text:
            return 0
        if text[0] == SPACE and SPACE * 2 not in text and text[-1] != SPACE:
            words = text[1:].split(SPACE)
            known = self._known.get
            total = 0
            for word in words:
                total += known(word) or self._count_new(word)
            return total
        return sum(self._merge(word) for word in WORD.findall(text))

    def _count_new(self, word: str) -> int:
        n = self._merge(SPACE + word)
        if len(word) <= KNOWN_LENGTH and len(self._known) < KNOWN_WORDS:
            self._known[word] = n
        return n

    def _merge(self, word: str) -> int:
        rank = self._rank
        if word in rank and len(word) <= 2:
            return 1
        symbols = list(word)
        n = len(symbols)
        count = sum(1 if c in rank or not self._byte_fallback else len(c.encode()) for c in symbols)
        following = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in rank:
                heap.append((rank[pair], i, pair))
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = following[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another neighbour
            symbols[i], symbols[j] = pair, ""
            count -= 1
            following[i] = k = following[j]
            if k < n:
                before[k] = i
                if (longer := pair + symbols[k]) in rank:
                    heapq.heappush(heap, (rank[longer], i, longer))
            h = before[i]
            if h >= 0 and (longer := symbols[h] + pair) in rank:
                heapq.heappush(heap, (rank[longer], h, longer))
        return count


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """One counter per Python worker and model file."""
    return TokenCounter(path)


def with_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``count_col``.

    ``model_path`` is a sentencepiece BPE model that every executor can read.
    A null text counts like an empty one, as 0 tokens.  Each row is counted
    where it is, so repeated rows, row order and table size do not matter.  A
    column already named ``count_col`` is replaced.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(model_path)
        for texts in batches:
            yield texts.map(lambda text: counter.count(text) if text else 0).astype("int64")

    return docs.withColumn(count_col, count(F.col(text_col)))


def document_token_counts_at(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(docs, model).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 4096).alias("over_limit"),
    )
