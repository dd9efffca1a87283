"""Scores of texts under an n-gram model of the whole corpus.

The model knows how often every word and word pair occurs in the training texts.  A pair's
probability is its own count smoothed by the probability of its second word:
``(pairs + STRENGTH * p(word)) / (first word's count + STRENGTH)``.

No task ever holds the corpus's counts.  Documents are dealt into blocks of about
``BLOCK_BYTES``.  A block counts its own distinct words and pairs and asks for the corpus's
counts of just those; the requests are spread over ranges of identifiers, where the counts
of all blocks are added up.  A frequent pair is asked for once a block, not once a use.

With the answers a block builds its part of the model as a trie of two levels:

* the words, with quantised log-probabilities and backoff weights, and monotone pointers
  to where the followers of each word begin;
* the followers, each numbered relative to its context, so that the whole level rises and
  is kept in Elias-Fano code, with quantised smoothed log-probabilities.

The levels lie in a memory-mapped file that goes with the task.  A text is scored by looking
up each word among the followers of the word before it, and by backing off where it isn't.

Defined results: null, empty and blank texts are a single end token.  Without training
texts every token is unknown.  Rows repeated exactly get equal scores and count repeatedly.
Identifiers of word pairs have 48 bits; a pair is taken for another one with a probability
of the number of different pairs divided by 3e14.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.elias_fano import EliasFano
from clickflow.llm.words import as_bytes, pair, slices, word_ids

BLOCK_BYTES, RANGE_BYTES = 6_000_000, 12_000_000
STRENGTH = 500.0
#: Identifiers of the begin and end of a text, below those of all words.
BEGIN, END = np.uint64(1), np.uint64(2)
BITS = {1: 62, 2: 48}
_STEP = 20 / 65535


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token identifiers (each text's words, then its end), the token before each, and where the texts begin."""
    ids, sizes = [], []
    for start, end in slices(texts):
        words, bounds = word_ids(texts[start:end])
        ids.append(np.insert((words >> np.uint64(2)) | np.uint64(4), bounds[1:], END))
        sizes.append(np.diff(bounds) + 1)
    ids = np.concatenate(ids) if ids else np.empty(0, np.uint64)
    starts = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1, np.int64)
    before = np.roll(ids, 1)
    before[starts[:-1]] = BEGIN
    return ids, before, starts


def _distinct(ids: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct identifiers, where each of ``ids`` stands among them, and their counts where ``counted``."""
    known, place = np.unique(ids, return_inverse=True)
    return known, place, np.bincount(place[counted], minlength=len(known))


def _pair_ids(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return pair(before, ids) >> np.uint64(64 - BITS[2])


def _ranges(known: np.ndarray, kind: int, ranges: int) -> np.ndarray:
    """Where each range of identifiers begins in a sorted array."""
    edges = np.array([(k << BITS[kind]) // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate(([0], np.searchsorted(known, edges), [len(known)]))


def _requests(block: int, kind: int, known: np.ndarray, counts: np.ndarray, ranges: int) -> list[tuple]:
    cuts = _ranges(known, kind, ranges)
    return [(r, block, kind, EliasFano.encode(known[a:b] - np.uint64((r << BITS[kind]) // ranges), (1 << BITS[kind]) // ranges + 1),
             counts[a:b].astype("<u4").tobytes()) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types))})


_REQUEST = (["range", "block", "kind", "ids", "counts"], [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()])


def _ask(ranges: int):
    def run(table: pa.Table) -> pa.Table:
        ids, before, starts = tokens(as_bytes(table["text"].combine_chunks()))
        counted = np.repeat(table["training"].to_numpy().astype(bool), np.diff(starts))
        block, rows = table["block"][0].as_py(), []
        for kind, wanted in ((1, ids), (2, _pair_ids(before, ids))):
            known, _, counts = _distinct(wanted, counted)
            rows += _requests(block, kind, known, counts, ranges)
        return _table(rows, *_REQUEST)
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Answer each request of one range with the sums over all requests."""
    rows = []
    for kind in (1, 2):
        own = table.filter(pa.compute.equal(table["kind"], kind))
        ids = [EliasFano(x).values() for x in own["ids"].to_pylist()]
        if ids:
            counts = np.concatenate([np.frombuffer(x, "<u4") for x in own["counts"].to_pylist()])
            _, place = np.unique(np.concatenate(ids), return_inverse=True)
            sums = np.bincount(place, counts).astype("<u8")[place]
            cuts = np.cumsum([len(x) for x in ids])[:-1]
            rows += [(b, r, kind, part.tobytes()) for b, r, part in zip(own["block"].to_pylist(), own["range"].to_pylist(), np.split(sums, cuts))]
    return _table(rows, ["block", "range", "kind", "sums"], [pa.int64(), pa.int32(), pa.int32(), pa.binary()])


def _word_totals(ranges: int):
    """Counts of the training words of a partition, in the form of a block's requests."""
    def run(batches):
        known, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            ids, _, _ = tokens(as_bytes(batch.column(0)))
            more, _, seen = _distinct(ids, np.ones(len(ids), bool))
            known, place = np.unique(np.concatenate((known, more)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, seen))).astype(np.int64)
        if len(known):
            yield from _table(_requests(0, 1, known, counts, ranges), *_REQUEST).to_batches()
    return run


def _sizes(table: pa.Table) -> pa.Table:
    """Number of tokens and of different tokens in one range."""
    known = np.unique(np.concatenate([EliasFano(x).values() for x in table["ids"].to_pylist()]))
    total = sum(int(np.frombuffer(x, "<u4").sum(dtype=np.int64)) for x in table["counts"].to_pylist())
    return pa.table({"tokens": [total], "different": [len(known)]})


def _quantised(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-logs / _STEP), 0, 65535).astype("<u2")


class Trie:
    """Two levels of n-grams in one memory-mapped file."""

    def __init__(self, word_logs: np.ndarray, backoffs: np.ndarray, contexts: np.ndarray, followers: np.ndarray, pair_logs: np.ndarray):
        """``contexts`` and ``followers``: word numbers of the pairs, sorted."""
        self.words = len(word_logs)
        starts = np.searchsorted(contexts, np.arange(self.words + 1)).astype(np.uint64)
        relative = contexts.astype(np.uint64) * np.uint64(self.words) + followers.astype(np.uint64)
        parts = [EliasFano.encode(starts, len(contexts) + 1), EliasFano.encode(relative, self.words * self.words + 1),
                 *(_quantised(x).tobytes() for x in (word_logs, backoffs, pair_logs))]
        with tempfile.TemporaryFile() as file:
            places = []
            for part in parts:
                file.write(bytes(-file.tell() % 8))
                places.append((file.tell(), len(part)))
                file.write(part)
            file.flush()
            levels = np.memmap(file, np.uint8, "r")
        cut = [levels[a:a + n] for a, n in places]
        self.pointers, self.followers = EliasFano(cut[0]), EliasFano(cut[1])
        self.word_logs, self.backoffs, self.pair_logs = (x.view("<u2") for x in cut[2:])
        self.starts = self.pointers.values().astype(np.int64)

    def logs(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each word after its context."""
        result = self.word_logs[word].astype(np.int64) + self.backoffs[context]
        some = np.flatnonzero(self.starts[context] < self.starts[context + 1])
        wanted = context[some].astype(np.uint64) * np.uint64(self.words) + word[some].astype(np.uint64)
        place = self.followers.successor(wanted)
        found = self.followers.at(place, wanted)
        result[some[found]] = self.pair_logs[place[found]]
        return -_STEP * result


def _score(ranges: int, total: int, different: int, strength: float):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, before, starts = tokens(as_bytes(texts["text"].combine_chunks()))
        by_kind = {1: [], 2: []}
        for r, kind, sums in sorted(zip(*(answers[c].to_pylist() for c in ("range", "kind", "sums")))):
            by_kind[kind].append(np.frombuffer(sums, "<u8"))
        counts, pair_counts = (np.concatenate(x).astype(float) if x else np.empty(0) for x in by_kind.values())
        known, word = np.unique(ids, return_inverse=True)
        logs = np.log10((counts + 0.1) / (total + 0.1 * (different + 1)))

        # The begin of a text is a context as frequent as its end.  It gets the number after the last word.
        context_counts = np.append(counts, counts[np.searchsorted(known, END)])
        context = np.where(before == BEGIN, len(known), np.searchsorted(known, before))
        _, first = np.unique(_pair_ids(before, ids), return_index=True)
        seen = pair_counts > 0
        left, right, both = context[first][seen], word[first][seen], pair_counts[seen]
        order = np.lexsort((right, left))
        left, right, both = left[order], right[order], both[order]
        smoothed = (both + strength * 10 ** logs[right]) / (context_counts[left] + strength)
        trie = Trie(np.append(logs, -20), np.log10(strength / (context_counts + strength)), left, right, np.log10(smoothed))
        found = np.concatenate([trie.logs(context[i:i + 200_000], word[i:i + 200_000]) for i in range(0, len(word), 200_000)])
        per_text = lambda x: np.add.reduceat(x, starts[:-1])
        return pa.table({"id": texts["id"], "n_tokens": np.diff(starts), "n_known": per_text((counts[word] > 0).astype(np.int64)),
                         "base_score": per_text(logs[word]), "score": per_text(found)})
    return run


def language_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                    strength: float = STRENGTH) -> DataFrame:
    """Per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score (words alone) and score (the model).

    ``training`` tells which rows the model learns from.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, ranges = size // BLOCK_BYTES + 1, size // RANGE_BYTES + 1
    request = "range int, block long, kind int, ids binary, counts binary"
    totals = (docs.where(training).select(F.col(text_col).cast("string")).mapInArrow(_word_totals(ranges), request)
              .groupBy("range").applyInArrow(_sizes, "tokens long, different long").agg(F.sum("tokens"), F.sum("different")).first())
    total, different = totals[0] or 0, totals[1] or 0

    texts = docs.select(F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("block"), F.col(id_col).alias("id"),
                        F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    answers = (texts.groupBy("block").applyInArrow(_ask(ranges), request)
               .groupBy("range").applyInArrow(_add_up, "block long, range int, kind int, sums binary"))
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(ranges, total, different, strength), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("id", id_col)
