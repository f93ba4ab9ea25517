"""Toxicity scores from a bidirectional gated recurrent network over word windows.

Every word gives a few inputs: how strongly the word itself, its beginnings and its inner characters speak for toxic
texts, learned from labelled documents. A GRU reads each window of words in both directions, attention pools its
states, and the highest window decides a document. The network is trained with numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import in_small_batches, stored
from tripmart.tables import read_table

WINDOW = 32
STRIDE = 16

# Labelled documents the model is fitted on, about so many at most of each label, and windows taken from each.
TRAIN_ROWS = 3_000
TRAIN_WINDOWS = 6

HIDDEN = 8
EPOCHS = 6
MIN_STEPS = 400
_BATCH = 128
_RATE = 0.01

BUCKETS = 1 << 18
MIN_SEEN = 5
_INPUTS = 4
_CACHE_LIMIT = 200_000
_SCORED_AT_ONCE = 2048
_STRIP = ".,;:!?\"'()[]{}*#$%&|<>"


def word_buckets(word: str) -> list[list[int]]:
    """Hash buckets of a lower-cased word: the word, its beginnings of 3 to 8 characters, its inner 5-grams."""
    def bucket(kind: str, part: str) -> int:
        return crc32((kind + part).encode()) % BUCKETS

    starts = [bucket("^", word[:n]) for n in range(3, min(8, len(word)) + 1)]
    return [[bucket("=", word)], starts, [bucket("~", word[i:i + 5]) for i in range(1, len(word) - 4)]]


class Words(dict):
    """Input vectors of words by their index, made from the evidence each bucket holds."""

    def __init__(self, evidence: np.ndarray):
        self._evidence = evidence
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.vectors = np.zeros((1024, _INPUTS), np.float32)  # index 0 is padding

    def __missing__(self, raw: str) -> int:
        index = len(self) + 1
        if index >= len(self.vectors):
            self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
        found = [max((self._evidence[b] for b in buckets), default=0.0) for buckets in word_buckets(raw.lower().strip(_STRIP))]
        self.vectors[index] = [*found, 1.0]
        self[raw] = index
        return index

    def windows(self, text: str | None) -> np.ndarray:
        """Word indexes of all overlapping windows of a text; the last one is padded. No words give no windows."""
        words = text.split() if text else []
        if not words:
            return np.zeros((0, WINDOW), np.int64)
        count = max(0, -(-(len(words) - WINDOW) // STRIDE)) + 1
        padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
        padded[:len(words)] = [self[word] for word in words]
        return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]

    def make_room(self) -> None:
        """Forget all words once there are many; only between texts, as windows refer to them."""
        if len(self) > _CACHE_LIMIT:
            self._reset()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Bidirectional GRU with attention pooling over windows of shape (windows, words, inputs)."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        shapes = {"bias": (1,), "out": (2 * HIDDEN,), "attend": (2 * HIDDEN,)}
        for way in ("f", "b"):
            shapes |= {f"w{way}": (_INPUTS, 3 * HIDDEN), f"u{way}": (HIDDEN, 3 * HIDDEN)}
        self.weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}

    def _read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each word; with ``keep``, also what the backward pass needs."""
        w, u = self.weights[f"w{way}"], self.weights[f"u{way}"]
        h, states = np.zeros((len(x), HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        inputs = x @ w
        for t in range(x.shape[1]) if way == "f" else reversed(range(x.shape[1])):
            held = h @ u
            gates = _sigmoid(inputs[:, t, :2 * HIDDEN] + held[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[:, t, 2 * HIDDEN:] + reset * held[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, held[:, 2 * HIDDEN:], update, reset, new))
            h = new + update * (h - new)
            states[:, t] = h
        return states

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        odds = states @ self.weights["attend"]
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", share, states)
        return share, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._pool(np.concatenate([self._read(x, "f"), self._read(x, "b")], axis=2))[2]

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(x, way, kept[way]) for way in "fb"], axis=2)
        share, pooled, score = self._pool(states)
        error = (score - labels) / len(x)
        out = {"bias": np.array([error.sum()]), "out": pooled.T @ error}
        d_pooled = error[:, None] * self.weights["out"]
        gain = np.einsum("nh,nth->nt", d_pooled, states)
        d_odds = share * (gain - (share * gain).sum(axis=1, keepdims=True))
        out["attend"] = np.einsum("nt,nth->h", d_odds, states)
        d_states = share[:, :, None] * d_pooled[:, None] + d_odds[:, :, None] * self.weights["attend"]
        for way, part in (("f", d_states[:, :, :HIDDEN]), ("b", d_states[:, :, HIDDEN:])):
            u = self.weights[f"u{way}"]
            d_w, d_u, d_h = np.zeros_like(self.weights[f"w{way}"]), np.zeros_like(u), 0.0
            for t, before, held, update, reset, new in reversed(kept[way]):
                d_h = d_h + part[:, t]
                d_new = d_h * (1 - update) * (1 - new * new)
                d_update = d_h * (before - new) * update * (1 - update)
                d_reset = d_new * held * reset * (1 - reset)
                d_inputs = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_held = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_w += x[:, t].T @ d_inputs
                d_u += before.T @ d_held
                d_h = d_h * update + d_held @ u.T
            out |= {f"w{way}": d_w, f"u{way}": d_u}
        return out

    def fit(self, x: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 2) -> None:
        """Adam over shuffled batches, with more epochs where there are few windows."""
        draw, step = np.random.default_rng(seed), 0
        epochs = max(epochs, -(-MIN_STEPS * _BATCH // len(x)))
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // _BATCH)):
                step += 1
                for name, gradient in self.gradients(x[rows], labels[rows]).items():
                    mean[name] += 0.1 * (gradient - mean[name])
                    spread[name] += 0.01 * (gradient ** 2 - spread[name])
                    move = mean[name] / (1 - 0.9 ** step) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[name] -= (_RATE * move).astype(np.float32)


class ToxicityModel:
    """Scores whole texts by their highest window; without training data every score is 0."""

    def __init__(self, evidence: np.ndarray, network: Network | None):
        self.evidence, self.network = evidence, network

    def score(self, texts: Iterable[str | None], words: Words) -> np.ndarray:
        """The score of each text. Texts without words get 0."""
        best, owners, waiting = [], [], []
        for i, text in enumerate(texts):
            best.append(0.0)
            found = words.windows(text) if self.network else ()
            for at in range(0, len(found), _SCORED_AT_ONCE):
                waiting.append(found[at:at + _SCORED_AT_ONCE])
                owners.append(np.full(len(waiting[-1]), i))
                if sum(map(len, waiting)) >= _SCORED_AT_ONCE:
                    self._settle(best, owners, waiting, words)
        self._settle(best, owners, waiting, words)
        return np.array(best)

    def _settle(self, best: list[float], owners: list, waiting: list, words: Words) -> None:
        if waiting:
            scores = self.network.score(words.vectors[np.concatenate(waiting)])
            for i, score in zip(np.concatenate(owners).tolist(), scores.tolist()):
                best[i] = max(best[i], score)
        owners.clear()
        waiting.clear()


def _bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label a bucket occurs."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
            words = {word.lower().strip(_STRIP) for word in text.split()}
            counts[toxic, list({b for word in words for buckets in word_buckets(word) for b in buckets})] += 1
    found = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_pydict({"bucket": found, "clean": counts[0, found], "toxic": counts[1, found]})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit a model on ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` mark with 0 or 1.

    About ``rows`` documents of each label are used, chosen by a hash of doc_id. Null texts and labels are left out.
    """
    in_small_batches(docs.sparkSession)
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), None)
    share = F.when(F.col("toxic") == 1, rows / sizes[1]).otherwise(rows / sizes[0])
    chosen = marked.filter((F.expr("xxhash64(doc_id) & 1048575") / (1 << 20)) < share)
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL").select("text", "toxic"), "labelled")

    counts = sample.mapInArrow(_bucket_counts, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(f"clean + toxic >= {MIN_SEEN}").toPandas()
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    evidence = np.zeros(BUCKETS, np.float32)
    odds = (counts.toxic + 0.5) / (totals.get(1, 0) + 1) / ((counts.clean + 0.5) / (totals.get(0, 0) + 1))
    evidence[counts.bucket] = np.clip(np.log(odds.astype(float)), -1, 5)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of each text with the strongest evidence."""
        words = Words(evidence)
        for batch in batches:
            found = []
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                words.make_room()
                indexes = words.windows(text)
                x = words.vectors[indexes]
                strongest = np.argsort(-x[:, :, :-1].max(axis=(1, 2)), kind="stable") if len(x) else []
                # Of a toxic text only the window with the strongest evidence is surely toxic.
                found += [(x[i].tobytes(), toxic) for i in strongest[:1 if toxic else TRAIN_WINDOWS]]
            yield pa.RecordBatch.from_pydict({"x": [x for x, _ in found], "toxic": [t for _, t in found]},
                                             schema=pa.schema([("x", pa.binary()), ("toxic", pa.int32())]))

    taken = sample.mapInArrow(windows, "x binary, toxic int").orderBy("toxic", "x").toPandas()
    if taken.toxic.nunique() < 2:
        return ToxicityModel(evidence, None)
    network = Network()
    network.fit(np.frombuffer(b"".join(taken.x), np.float32).reshape(-1, WINDOW, _INPUTS), taken.toxic.to_numpy(np.float32))
    return ToxicityModel(evidence, network)


def toxicity(text: Column, spark: SparkSession, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for a text column; null texts and texts without words get 0."""
    in_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(shared.value.evidence)
        for batch in batches:
            words.make_room()
            yield pa.array(shared.value.score((text.as_py() for text in batch), words), pa.float64())

    return run(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document serves for evaluation only: one in five, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_query(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every whole document, from a model that never saw the labels of the held-out ones."""
    docs = read_table(spark, tables, "documents")
    model = train(docs, read_table(spark, tables, "labels").filter(~held_out(F.col("doc_id"))))
    score = toxicity(F.col("text"), spark, model)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
