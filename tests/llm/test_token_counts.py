import os
import random
import tracemalloc

from cardlake.llm.token_counts import (BYTE_SCORE, WORD_START, TokenTrie, piece_scores, token_count_report,
                                       token_counts)
from tests.llm.helpers import documents


def best_split(text, scores):
    """Greatest score and fewest tokens over every way to split a text."""
    if not text:
        return 0.0, 0
    size = len(text[0].encode())
    score, tokens = best_split(text[1:], scores)
    options = [(score + size * BYTE_SCORE, tokens - size)]
    for end in range(1, len(text) + 1):
        if text[:end] in scores:
            score, tokens = best_split(text[end:], scores)
            options.append((score + scores[text[:end]], tokens - 1))
    return max(options)


def test_equals_all_splits():
    draw = random.Random(1)
    pieces = {"".join(draw.choice("abé" + WORD_START) for _ in range(draw.randrange(1, 5))) for _ in range(60)}
    scores = {p: -float(draw.randrange(1, 60)) for p in sorted(pieces)}
    for limit in (5, 10 ** 6):
        trie = TokenTrie(scores, limit)
        for _ in range(600):
            word = "".join(draw.choice("abéz") for _ in range(draw.randrange(9)))
            assert trie.count(word) == -best_split(WORD_START + word, scores)[1]


def test_documents(spark):
    scores = {WORD_START: -1.0, WORD_START + "ab": -1.0, "c": -1.0}
    texts = [None, "", " \n ", "ab", "ab abc\nab", "é", "ab " * 20_000]
    rows = token_counts(documents(spark, texts), scores).collect()
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in rows} == {
        0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (3, 4), 5: (1, 3), 6: (20_000, 20_000)}
    assert token_counts(documents(spark, texts).limit(0), scores).count() == 0


def test_report(spark, sf0001):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert TokenTrie(scores).count("the") == 1
    rows = token_count_report(spark, sf0001).collect()
    assert len(rows) == 200 and all(r.n_words <= r.n_tokens for r in rows)


def test_long_words_take_little_memory():
    trie = TokenTrie({"ab": -1.0, "abc": -1.5, WORD_START: -1.0})
    tracemalloc.start()
    assert trie.count("ab" * 500_000) == 500_001
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
    assert trie.count("ab" * 49 + "abc") == 51 and len(trie.best) < 300


def test_words_try_only_pieces_that_can_end_there():
    class Scores(dict):
        lookups = 0

        def __getitem__(self, piece):
            self.lookups += 1
            return super().__getitem__(piece)

        def __contains__(self, piece):
            self.lookups += 1
            return super().__contains__(piece)

        def get(self, piece, default=None):
            self.lookups += 1
            return super().get(piece, default)

    draw = random.Random(2)
    scores = Scores({"a": -1.0, "b": -1.0, "ab": -1.5, "abcabcabcabc": -2.0})
    trie = TokenTrie(scores)
    words = ["".join(draw.choice("abc") for _ in range(20)) for _ in range(1_000)]
    for word in words:
        trie.count(word)
    assert scores.lookups < len(words)


def test_words_in_any_order():
    draw = random.Random(3)
    scores = {"a": -3.0, "b": -4.0, "ab": -5.0, "bab": -6.0, "aaé": -2.0, WORD_START + "a": -1.0}
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(8))) for _ in range(300)] + ["ab" * 80] * 2
    counts = TokenTrie(scores).count_all(words)
    assert counts == [TokenTrie(scores).count(word) for word in words]
    assert counts[:300] == [-best_split(WORD_START + word, scores)[1] for word in words[:300]]
