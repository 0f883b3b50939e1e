"""Removal of benchmark passages from training texts.

The test items, as normalised words, are read into one generalised suffix
automaton, which knows every word sequence that occurs in any item.  Training
words stream through it; at each word it gives the length of the longest
sequence ending there that an item contains.  Where that reaches the window
length, the words belong to a benchmark passage.  An item shorter than the
window counts where it occurs as a whole.

Words that no item uses reset the automaton, so array operations first find the
stretches made of item words only, and just those are streamed.

The documents are read once, without a shuffle.  The automaton goes to every
task, so its size is bounded: items are taken in groups of at most ``GROUP_WORDS``
words, which take about 300 bytes each.  With several groups the documents are
written once with a row key, each group looks for its passages in turn, and what
the groups found comes together by the key.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.words import ALPHANUMERIC, slices, split_words, text_bytes
from cardlake.session import run_folder
from cardlake.sources.tables import read_table

WINDOW_WORDS = 10
GROUP_WORDS = 200_000
MAX_COVERAGE = 0.5

_SPANS = "array<struct<start: long, end: long>>"
_FOUND = pa.struct([("n_words", pa.int64()),
                    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string()))])


class ItemAutomaton:
    """Suffix automaton over the word sequences of many items."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.whole: dict[int, tuple[int, list[str]]] = {}
        self.ends: list[tuple[int, str]] = []
        self.vocabulary: dict[int, int] = {}
        self.shortest = window

    def add(self, item: str, hashes: list[int]) -> None:
        """Read one item; an item without words is skipped."""
        if not hashes:
            return
        self.shortest = min(self.shortest, len(hashes))
        last = 0
        for word in hashes:
            last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
            self.ends.append((last, item))
        if len(hashes) < self.window:
            self.whole.setdefault(last, (len(hashes), []))[1].append(item)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[state] = known if fits else self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter sequences of ``known`` a state of their own."""
        short = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def finish(self) -> PassageFinder:
        """The matching half of the automaton, in flat tables."""
        return PassageFinder(self)


class PassageFinder:
    """Finds item passages in a stream of words.

    ``top`` is, for each state, the state of its shortest suffix that is still a
    window long; the items that hold a window are kept there.
    """

    def __init__(self, automaton: ItemAutomaton):
        self.window, self.shortest, self.whole = automaton.window, automaton.shortest, automaton.whole
        self.vocabulary, self.size = automaton.vocabulary, max(1, len(automaton.vocabulary))
        self.link, self.length = array("l", automaton.link), array("l", automaton.length)
        self.steps = {state * self.size + word: target for state, steps in enumerate(automaton.next)
                      for word, target in steps.items()}
        self.top = array("l", range(len(self.link)))
        holders: dict[int, set[str]] = {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if self.length[self.link[state]] >= self.window:
                self.top[state] = self.top[self.link[state]]
        for state, item in automaton.ends:
            if self.length[state] >= self.window:
                holders.setdefault(self.top[state], set()).add(item)
        # Most windows of an item have the same holders and share one tuple.
        shared: dict[tuple[str, ...], tuple[str, ...]] = {}
        names = ((state, tuple(sorted(items))) for state, items in holders.items())
        self.holders = {state: shared.setdefault(own, own) for state, own in names}

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word intervals inside item passages, and the items they are from."""
        spans, items = [], set()
        state = matched = 0
        steps, size = self.steps, self.size
        for end, word in enumerate(words, 1):
            target = steps.get(state * size + word)
            while target is None and state:
                state = self.link[state]
                matched = self.length[state]
                target = steps.get(state * size + word)
            if target is None:
                continue
            state = target
            matched += 1
            suffix = self.top[state]
            if matched >= self.window:
                spans.append((end - self.window, end))
                items.update(self.holders[suffix])
            while self.whole and suffix > 0:
                length, names = self.whole.get(suffix, (0, ()))
                if names and length <= matched:
                    spans.append((end - length, end))
                    items.update(names)
                suffix = self.link[suffix]
        return spans, items


def _hashed_words(texts: pa.Array):
    return split_words(*text_bytes(texts), word_bytes=ALPHANUMERIC, lower=True)


def passage_finders(items: DataFrame, window: int, group_words: int = GROUP_WORDS) -> Iterator[PassageFinder]:
    """Finders for the items, each for about ``group_words`` words at most.  The
    items are read one partition at a time."""
    automaton, size = ItemAutomaton(window), 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        hashes = _hashed_words(pa.array([row.text], pa.string())).hashes.tolist()
        if size and size + len(hashes) > group_words:
            yield automaton.finish()
            automaton, size = ItemAutomaton(window), 0
        automaton.add("" if row.item_id is None else row.item_id, hashes)
        size += len(hashes)
    yield automaton.finish()


def _marked(docs: DataFrame, items: DataFrame, window: int, group_words: int) -> DataFrame:
    """``docs`` with one more column at the end: number of words, maximal hits and
    items of each row."""
    found, key = f"found_{uuid.uuid4().hex}", f"key_{uuid.uuid4().hex}"
    column = F.lit(None).cast(f"struct<n_words: long, hits: {_SPANS}, items: array<string>>")
    finders = passage_finders(items, window, group_words)
    empty = docs.withColumn(found, column)
    marked = empty.mapInArrow(_marker(next(finders)), empty.schema)
    folder, others = "", []
    for finder in finders:
        if not others:
            folder = run_folder(docs.sparkSession, "benchmark_passages")
            marked.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
            marked = docs.sparkSession.read.parquet(f"{folder}/documents")
        texts = marked.select(key, "text", column.alias(found))
        others.append(f"{folder}/group-{len(others) + 2}")
        texts.mapInArrow(_marker(finder), texts.schema).where(F.size(f"{found}.hits") > 0).drop("text").write.parquet(others[-1])
    if not others:
        return marked
    more = docs.sparkSession.read.parquet(*others).groupBy(key).agg(
        F.flatten(F.collect_list(f"{found}.hits")).alias("more_hits"),
        F.flatten(F.collect_list(f"{found}.items")).alias("more_items")).alias("more")
    hits = F.concat(f"{found}.hits", F.coalesce("more.more_hits", F.array()))
    names = F.concat(f"{found}.items", F.coalesce("more.more_items", F.array()))
    both = F.struct(F.col(f"{found}.n_words").alias("n_words"), _merged_spans(F.array_sort(hits)).alias("hits"),
                    F.array_distinct(names).alias("items"))
    return marked.join(more, key, "left").select(*[marked[f"`{name}`"] for name in docs.columns], both.alias(found))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   group_words: int = GROUP_WORDS) -> DataFrame:
    """Where documents repeat benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``.  Words are runs of letters, digits and non-ASCII characters, A-Z
    as a-z.  Returns for each row its number of words, the maximal word
    intervals inside item passages (end exclusive) and the ids of the items.
    Null texts and texts without words have no hits; neither has any document
    if no item has words.  Every row stands for itself, whatever its id, and the
    result does not depend on ``group_words``.
    """
    marked = _marked(docs.select(F.col("doc_id").cast("long"), "text"), items, window, group_words)
    return marked.select("doc_id", f"{marked.columns[-1]}.*")


def _merged_spans(spans: Column) -> Column:
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(spans, F.array().cast(_SPANS), add)


def _word_numbers(finder: PassageFinder) -> Callable[[np.ndarray], np.ndarray]:
    """Maps word hashes to the finder's numbers; -1 for words of no item."""
    codes = np.array(sorted(finder.vocabulary), dtype=np.uint64)
    ids = np.array([finder.vocabulary[int(c)] for c in codes], dtype=np.int64)

    def numbers(hashes: np.ndarray) -> np.ndarray:
        if not len(codes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(codes, hashes), len(codes) - 1)
        return np.where(codes[at] == hashes, ids[at], -1)

    return numbers


def _marker(finder: PassageFinder):
    """Puts what the finder finds into the last column."""
    numbers = _word_numbers(finder)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _hashed_words(part.column("text"))
                hits, items = _document_hits(finder, numbers(words.hashes), words.first)
                found = pa.StructArray.from_arrays([pa.array(np.diff(words.first), pa.int64()), pa.array(hits, _FOUND[1].type),
                                                    pa.array(items, _FOUND[2].type)], fields=list(_FOUND))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], part.schema.names)

    return mark


def _cutter(max_coverage: float):
    """Takes the passages in the last column out of the texts and drops the column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hits = part.column(part.num_columns - 1).field("hits").to_pylist()
                part = part.select(part.schema.names[:-1])
                texts, kept = part.column("text").to_pylist(), np.ones(part.num_rows, dtype=bool)
                for row in (r for r, spans in enumerate(hits) if spans):
                    words = _hashed_words(part.column("text").slice(row, 1))
                    spans = [(span["start"], span["end"]) for span in hits[row]]
                    kept[row] = sum(end - start for start, end in spans) <= max_coverage * len(words.starts)
                    own = texts[row].encode()
                    edges = [0]
                    for start, end in spans:
                        edges += [words.starts[start], words.ends[end - 1]]
                    edges.append(len(own))
                    texts[row] = b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).filter(
                    pa.array(kept))

    return cut


def _document_hits(finder: PassageFinder, words: np.ndarray, first: np.ndarray) -> tuple[list, list]:
    hits: list[list[dict]] = [[] for _ in first[1:]]
    items: list[set[str]] = [set() for _ in first[1:]]
    outside = np.union1d(np.flatnonzero(words < 0), first) if len(words) else first
    starts = np.union1d(np.flatnonzero(words < 0) + 1, first)
    starts = starts[starts < len(words)]
    stops = outside[np.searchsorted(outside, starts, side="right")] if len(starts) else starts
    stops = np.where(words[starts] < 0, starts, stops) if len(starts) else stops
    long_enough = stops - starts >= finder.shortest
    for start, stop in zip(starts[long_enough].tolist(), stops[long_enough].tolist()):
        spans, names = finder.match(words[start:stop].tolist())
        if not spans:
            continue
        row = int(np.searchsorted(first, start, side="right")) - 1
        items[row] |= names
        shift = start - int(first[row])
        for begin, end in sorted(spans):
            begin, end = begin + shift, end + shift
            if hits[row] and begin <= hits[row][-1]["end"]:
                hits[row][-1]["end"] = max(end, hits[row][-1]["end"])
            else:
                hits[row].append({"start": begin, "end": end})
    return hits, [sorted(x) for x in items]


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                               max_coverage: float = MAX_COVERAGE, group_words: int = GROUP_WORDS) -> DataFrame:
    """``docs`` without the passages that ``benchmark_hits`` finds.

    A passage goes from the first letter of its first word to the last of its
    last.  Documents with more than ``max_coverage`` of their words in passages
    go as a whole.  All other columns and rows stay as they are.  Nothing is cut
    before all groups of items have been looked for.
    """
    return _marked(docs, items, window, group_words).mapInArrow(_cutter(max_coverage), docs.schema)


def hit_words(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document, with a digest of the items hit."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", hit_words(F.col("hits")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "hits")
