"""Token counts without tokens: greedy longest-match word pieces from one pass over each word.

The vocabulary is a trie. Where the next character leaves the trie, a failure link leads to the
node of the text that greedy matching would have left over, and the node knows how many pieces it
would have cut off by then. A word costs one step per character, whatever its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.llm.text import distinct_words, slices


class PieceCounter:
    """Counts the pieces of a word: the longest piece that starts it, then the longest
    continuation of what is left, and so on. A word that pieces cannot cover is unknown.

    An empty start is the mark of a word's beginning as a piece of its own: where no longer start
    fits, it counts as one piece and continuations cover the whole word."""

    def __init__(self, starts: Iterable[str], continuations: Iterable[str]):
        #: Node 0 begins a word, node 1 goes on with it.
        self.next: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((0, starts), (1, continuations)):
            for piece in pieces:
                node = root
                for c in piece:
                    to = self.next[node].get(c)
                    if to is None:
                        to = self.next[node][c] = len(self.next)
                        self.next.append({})
                    node = to
                ends.add(node)
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        if 0 in ends:
            self.fail[0], self.popped[0] = 1, 1
        level = [0, 1]
        while level:  # by depth: a link leads to a text that is no longer, and from a start to continuations
            below = []
            for node in level:
                for c, child in self.next[node].items():
                    below.append(child)
                    if child in ends:
                        self.fail[child], self.popped[child] = 1, 1
                        continue
                    to, popped = self.fail[node], self.popped[node]
                    while to >= 0 and c not in self.next[to]:
                        popped += self.popped[to]
                        to = self.fail[to]
                    if to >= 0:
                        self.fail[child], self.popped[child] = self.next[to][c], popped
            level = below

    def count(self, word: str) -> int:
        """Number of pieces, or -1 for an unknown word."""
        following, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for c in word:
            while (to := following[node].get(c)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return -1
            node = to
        while node > 1:
            total += popped[node]
            node = fail[node]
        return total if node >= 0 else -1


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Word starts and continuations of a sentencepiece model, which marks starts with U+2581."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [x[1:] for x in pieces if x[0] == "▁"], [x for x in pieces if "▁" not in x]


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` of every whole text.

    ``vocabulary`` is the path of a sentencepiece model, by default ``piece_bpe_32k.model`` in
    TOKENIZER_DIR. An unknown word is one token. Null and empty texts have no tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(path))  # as large as the vocabulary

    def count(batches) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*shared.value)
        for batch in slices(batches):
            words, codes, n_words = distinct_words(batch.column("text"), lower=False)
            pieces = np.fromiter(map(counter.count, words.to_pylist()), np.int64, len(words))[codes]
            row = np.repeat(np.arange(len(n_words)), n_words)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words),
                pa.array(np.bincount(row, np.abs(pieces), len(n_words)).astype(np.int64)),
                pa.array(np.bincount(row, pieces < 0, len(n_words)).astype(np.int64))],
                ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint")
