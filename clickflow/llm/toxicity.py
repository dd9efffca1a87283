"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary texts.

Both models count after how many different words a word or a word pair was seen, so that a
passage copied a thousand times counts once.  They take a discount off every count
and give what they save to a backoff model that they share, which holds the counts that
both classes have in common.  An expression that was seen only a few times is thus judged
by the shared counts and says little about either class.

A text is described by the difference of its two log-likelihoods, divided by its length:
over the whole text, and in the window of ``WINDOW`` words where it is largest, because a
few toxic words can stand in a long ordinary text.  A logistic curve through the two
numbers, fitted on labelled texts that the models haven't counted, gives the probability.

The models learn from a sample of labelled texts, at most ``per_class`` of each class and together at
most ``class_bytes`` long, so they have a bounded size and can be sent to every executor.

Defined results: null, empty and blank texts have both differences 0 and get the score of
such a text.  Labels that are null are ignored.  If a class has no labelled text, every
score is the share of toxic labels (0 without labels).  Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import stored
from clickflow.llm.words import NOT_BARE, as_bytes, pair, slices, word_ids

WINDOW = 10
#: Discounts to choose from; the one that fits the held-back texts best is taken.
DISCOUNTS = (2.0, 4.0, 8.0)


@dataclass
class ToxicityModel:
    """Sorted word and pair identifiers with the log-likelihood difference each stands for."""
    words: np.ndarray
    word_gain: np.ndarray
    word_backoff: np.ndarray
    pairs: np.ndarray
    pair_gain: np.ndarray
    curve: np.ndarray


def _find(table: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, ids), max(len(table) - 1, 0))
    return at, table[at] == ids if len(table) else np.zeros(len(ids), bool)


def gains(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """For each text its log-likelihood difference per word: of the whole, and of its most toxic window."""
    rows = []
    for start, end in slices(texts):
        ids, bounds = word_ids(texts[start:end], NOT_BARE)
        at, known = _find(model.words, ids)
        gain = np.where(known, model.word_gain[at] if len(model.words) else 0, 0.0)
        if len(ids) > 1:
            pair_at, seen = _find(model.pairs, pair(ids[:-1], ids[1:]))
            seen[bounds[(bounds > 0) & (bounds < len(ids))] - 1] = False
            backoff = np.where(known[:-1], model.word_backoff[at[:-1]] if len(model.words) else 0, 0.0)
            backoff[bounds[(bounds > 0) & (bounds < len(ids))] - 1] = 0
            gain[1:] = np.where(seen, model.pair_gain[pair_at] if len(model.pairs) else 0, gain[1:] + backoff)
        total = np.concatenate(([0.0], np.cumsum(gain)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = min(WINDOW, b - a)
            rows.append((0.0, 0.0) if a == b else ((total[b] - total[a]) / (b - a), (total[a + n:b + 1] - total[a:b + 1 - n]).max() / n))
    return np.array(rows, float).reshape(-1, 2)


def _runs_in_context(batches):
    """The distinct (word before, word or pair, class) of a batch; no context crosses texts."""
    for batch in batches:
        texts, toxic = as_bytes(batch.column(0)), np.array(batch.column(1).to_pylist(), np.int64)
        for start, end in slices(texts):
            ids, bounds = word_ids(texts[start:end], NOT_BARE)
            if not len(ids):
                continue
            label, place = np.repeat(toxic[start:end], np.diff(bounds)), np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
            before = np.where(place > 0, np.roll(ids, 1), np.uint64(0))
            second = place > 0
            further = np.where(place > 1, np.roll(ids, 2), np.uint64(0))
            table = pa.table({"left": np.concatenate((np.zeros(len(ids), np.uint64), before[second])).view(np.int64),
                              "right": np.concatenate((ids, ids[second])).view(np.int64),
                              "before": np.concatenate((before, further[second])).view(np.int64),
                              "pair": np.concatenate((np.zeros(len(ids), bool), np.ones(second.sum(), bool))),
                              "toxic": np.concatenate((label, label[second]))})
            yield from table.group_by(table.column_names).aggregate([]).to_batches()


def _interpolated(counts: np.ndarray, lower: np.ndarray, discount: float) -> np.ndarray:
    """Word probabilities of one class: discounted counts, and what was taken off given to the lower order."""
    kept = np.maximum(counts - discount, 0)
    return (kept + (counts.sum() - kept.sum()) * lower) / counts.sum()


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 5000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", class_bytes: int = 100_000_000) -> ToxicityModel:
    """Learn from labelled texts of each class, chosen by a hash of their ids: at most ``per_class``, and ``class_bytes`` in all."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("toxic"), F.xxhash64(F.lit(5), id_col).alias("draw"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy("draw").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    drawn = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen.withColumnRenamed(id_col, "id")), "id")  # at most 2 * per_class ids
    upto = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.partitionBy("toxic").orderBy("draw", "id"))
    sample = stored(drawn.withColumn("upto", upto).where(F.col("upto") <= class_bytes).select("text", "toxic", "draw"), "labelled-sample")
    to_fit = F.pmod("draw", F.lit(4)) == 0
    counts = (sample.where(~to_fit).select("text", "toxic").mapInArrow(_runs_in_context, "left long, right long, before long, pair boolean, toxic long").distinct()
              .groupBy("left", "right", "pair").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toArrow())
    held_back, best, model = sample.where(to_fit), None, None
    for discount in DISCOUNTS:
        tried = _model(counts, discount)
        rows = _gains_of(held_back, tried, "text", "toxic").toPandas()
        x, y = rows[["whole", "window"]].to_numpy(), rows["toxic"].to_numpy(float)
        tried.curve = fit_curve(x, y)
        p = np.clip(1 / (1 + np.exp(-np.clip(tried.curve[0] + x @ tried.curve[1:], -30, 30))), 1e-6, 1 - 1e-6)
        loss = -np.mean(np.where(y == 1, np.log(p), np.log(1 - p))) if len(y) else 0.0
        if best is None or loss < best:
            best, model = loss, tried
    return model


def _model(counts: pa.Table, discount: float) -> ToxicityModel:
    """Both class models from the context counts, as differences of their log-likelihoods."""
    column = lambda name: counts.column(name).to_numpy()
    is_pair, right, left = column("pair").astype(bool), column("right").view(np.uint64), column("left").view(np.uint64)
    by_class = np.stack((column("n") - column("toxic"), column("toxic"))).astype(float)
    order = np.argsort(right[~is_pair])
    words, word_counts = right[~is_pair][order], by_class[:, ~is_pair][:, order]
    left_at, right_at, pair_counts = np.searchsorted(words, left[is_pair]), np.searchsorted(words, right[is_pair]), by_class[:, is_pair]
    model = ToxicityModel(words, np.zeros(len(words)), np.zeros(len(words)), np.empty(0, np.uint64), np.empty(0), np.zeros(3))
    if not len(words) or word_counts.sum(axis=1).min() == 0:
        return model
    shared = word_counts.min(axis=0) + 1
    single = [_interpolated(c, shared / shared.sum(), discount) for c in word_counts]
    spare, whole = [], []
    for pairs, lower in zip(pair_counts, single):
        context = np.maximum(np.bincount(left_at, pairs, len(words)), 1)
        kept = np.maximum(pairs - discount, 0)
        spare.append(np.maximum(1 - np.bincount(left_at, kept, len(words)) / context, 1e-9))
        whole.append(kept / context[left_at] + spare[-1][left_at] * lower[right_at])
    often = pair_counts.max(axis=0) > discount if len(left_at) else np.zeros(0, bool)
    ids = pair(left[is_pair], right[is_pair])[often]
    order = np.argsort(ids)
    model.word_gain, model.word_backoff = np.log(single[1] / single[0]), np.log(spare[1] / spare[0])
    model.pairs, model.pair_gain = ids[order], np.log(whole[1] / whole[0])[often][order]
    return model


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic weights (intercept first) by Newton steps."""
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6)
        return np.array([np.log(share / (1 - share)), 0.0, 0.0])
    x, w = np.column_stack((np.ones(len(x)), x)), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _gains_of(docs: DataFrame, model: ToxicityModel, text_col: str, keep: str) -> DataFrame:
    kind = docs.schema[keep].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = gains(sent.value, as_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], [keep, "whole", "window"])

    return docs.select(keep, text_col).mapInArrow(run, f"`{keep}` {kind}, whole double, window double")


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``score``, the probability that its text is toxic."""
    intercept, whole, window = map(float, model.curve)
    return _gains_of(docs, model, text_col, id_col).select(
        id_col, (1 / (1 + F.exp(-(intercept + whole * F.col("whole") + window * F.col("window"))))).alias("score"))
