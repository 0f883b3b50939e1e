"""Unigram token counts of documents.

A text's words are split into vocabulary pieces so that the pieces' scores sum
to the greatest total.  The best total for a word's first characters does not
depend on what follows, so the distinct words of some texts form a trie, and each
trie node is scored once; words that share a prefix share its work.  Every further
occurrence of a word only looks its number of tokens up.

The vocabulary's own order gives the scores: frequent pieces come first, and by
Zipf's law a piece of rank r has a probability in proportion to 1 / r.
Characters outside the vocabulary count one token for each UTF-8 byte.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cardlake.llm.words import slices
from cardlake.sources.tables import read_table

WORD_START = "▁"
KNOWN_WORDS = 500_000
LAST_TOKENS = 100_000
SLICE_BYTES = 1 << 24
STORED_LETTERS = 100
BYTE_SCORE = -20.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log scores of the text pieces of a vocabulary file, by rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.vocab_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(pieces, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + 1) - math.log(math.log(len(ranked) + 2))
            for rank, i in enumerate(ranked, 1)}


class TokenTrie:
    """Token counts of words, with one forward score for each shared prefix.

    Only the branch of the last word is kept; the next word starts where it leaves
    that branch, so words in sorted order score each node of their trie once.  A
    branch ends after ``STORED_LETTERS``; beyond, only the scores that a piece can
    reach are kept.

    A node also has a tail: the longest end of its text that begins a piece.  Every
    piece that ends at the next letter lies within the tail and that letter, so
    scoring a node tries those pieces alone.

    Counts of words of up to ``STORED_LETTERS`` are kept for later texts.  They are
    dropped when there are more than ``max_words``, which bounds memory and only
    means that the words are scored anew.
    """

    def __init__(self, scores: dict[str, float], max_words: int = KNOWN_WORDS):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.beginnings = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        self.last_tokens = lru_cache(LAST_TOKENS)(self._last_tokens)
        self.max_words = max_words
        self.known: dict[str, int] = {}
        self.branch = ""
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        self.tails: list[str] = [""]

    def count(self, word: str) -> int:
        """The number of tokens of a word."""
        return self.count_all([word])[0]

    def count_all(self, words: list[str]) -> list[int]:
        """The number of tokens of each word."""
        if len(self.known) > self.max_words:
            self.known.clear()
        fresh = {word: self._score(WORD_START + word) for word in sorted(set(words).difference(self.known))}
        counts = [fresh[word] if word in fresh else self.known[word] for word in words]
        self.known.update((word, tokens) for word, tokens in fresh.items() if len(word) <= STORED_LETTERS)
        return counts

    def _score(self, text: str) -> int:
        stored = text[:STORED_LETTERS]
        shared = 0
        for letter, other in zip(stored, self.branch):
            if letter != other:
                break
            shared += 1
        best, tails = self.best, self.tails
        del best[shared + 1:], tails[shared + 1:]
        self.branch = stored
        tail = tails[-1]
        for letter in stored[shared:]:
            tail, score = self._forward(tail + letter, best)
            tails.append(tail)
            best.append(score)
        if len(text) == len(stored):
            return -best[-1][1]
        path = deque(best, self.longest)
        for letter in text[STORED_LETTERS:]:
            tail, score = self._forward(tail + letter, path)
            path.append(score)
        return -path[-1][1]

    def _forward(self, recent: str, path: Sequence[tuple[float, int]]) -> tuple[str, tuple[float, int]]:
        """The tail and the best score and minus its tokens of a text that ends
        in ``recent``; of equal scores, the one with fewer tokens.  ``path`` has
        the best of the prefixes before."""
        tail, last = self.last_tokens(recent)
        best, fewest = -math.inf, 0
        for letters, piece, size in last:
            score, tokens = path[-letters]
            score += piece
            if score > best or score == best and tokens - size > fewest:
                best, fewest = score, tokens - size
        return tail, (best, fewest)

    def _last_tokens(self, recent: str) -> tuple[str, list[tuple[int, float, int]]]:
        """The tail of a text that ends in ``recent``, and what its last token can
        be: letters, score and number of tokens of each piece, and of the last
        letter's bytes if no piece is as good."""
        ends = [recent[start:] for start in range(len(recent))]
        last = [(len(end), self.scores[end], 1) for end in ends if end in self.scores]
        size = len(recent[-1].encode())
        if self.scores.get(recent[-1], -math.inf) < size * BYTE_SCORE:
            last.append((1, size * BYTE_SCORE, size))
        return next((end for end in ends if end in self.beginnings), ""), last


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Words are separated by white space.  Null, empty and blank texts have no
    tokens.  Every row stands for itself; there is no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TokenTrie(scores)
        for batch in chain.from_iterable(slices(batch, "text", SLICE_BYTES) for batch in batches):
            texts = pc.utf8_split_whitespace(batch.column("text").cast(pa.large_string()).fill_null(""))
            words = texts.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            # White space at either end of a text leaves an empty string there, which is no word.
            is_word = np.array([word != "" for word in distinct], dtype=np.int64)
            tokens = np.array(trie.count_all(distinct), dtype=np.int64) * is_word
            first, indices = texts.offsets.to_numpy(), words.indices.to_numpy()
            n_words, n_tokens = (np.diff(np.append(0, np.cumsum(each[indices]))[first]) for each in (is_word, tokens))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(n_tokens)],
                                             ["doc_id", "n_words", "n_tokens"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(count, "doc_id long, n_words long, n_tokens long"))


def token_count_report(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents.  ``model_file`` defaults to the 32k-piece
    vocabulary in the folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, tables_dir, "documents"), piece_scores(model_file))
