"""Language identification by a convolutional network over bytes.

A text is cut into windows of fixed length. In a window, filters of several
widths slide over the bytes, each filter keeps its strongest response, and a
softmax over these gives the languages' probabilities. A text's languages are
judged by all its windows together.

The network is trained in numpy on windows of labelled texts, whose number is
bounded. All texts are then classified where they lie, in batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglog.llm.shingles import chunks

WINDOW = 192
WIDTHS = (2, 4)
FILTERS = 32
DIMENSIONS = 8
#: Bound of the training data: windows for each language.
TRAINING_WINDOWS = 1000
PASSES, BATCH, RATE = 12, 64, 0.01
#: Windows that are classified side by side.
TOGETHER = 512
UNKNOWN = "und"


@dataclass
class Network:
    """embed: byte to vector; filters: one matrix for each width; last: from responses to languages."""

    languages: list[str]
    embed: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    last: np.ndarray
    last_bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embed, *self.filters, *self.bias, self.last, self.last_bias]

    def responses(self, windows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """For each width: the stretches of vectors, where each filter responds most, and how much."""
        vectors = self.embed[windows].reshape(len(windows), -1)
        stretches, places, most = [], [], []
        for width, weight, bias in zip(WIDTHS, self.filters, self.bias):
            view = np.lib.stride_tricks.sliding_window_view(vectors, width * DIMENSIONS, axis=1)[:, ::DIMENSIONS]
            out = np.ascontiguousarray(view).reshape(-1, width * DIMENSIONS) @ weight
            out = out.reshape(len(windows), -1, FILTERS)
            stretches.append(view)
            places.append(out.argmax(axis=1) if len(windows) <= BATCH else np.zeros(0, int))
            most.append(np.maximum(out.max(axis=1) + bias, 0))
        return stretches, places, most

    def log_probabilities(self, most: list[np.ndarray]) -> np.ndarray:
        score = np.concatenate(most, axis=1) @ self.last + self.last_bias
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))

    def classify(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for every window."""
        parts = [self.log_probabilities(self.responses(windows[k : k + TOGETHER])[2]) for k in range(0, len(windows), TOGETHER)]
        return np.concatenate([np.zeros((0, len(self.languages)), np.float32), *parts])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        stretches, places, most = self.responses(windows)
        miss = np.exp(self.log_probabilities(most))
        miss[np.arange(len(labels)), labels] -= 1
        miss /= len(labels)
        back = miss @ self.last.T
        embed, filters, bias = np.zeros_like(self.embed), [], []
        rows = np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            pull = back[:, k * FILTERS : (k + 1) * FILTERS] * (most[k] > 0)
            strongest = stretches[k][rows, places[k]]
            filters.append(np.einsum("nfd,nf->df", strongest, pull))
            bias.append(pull.sum(axis=0))
            to_vectors = (pull[:, :, None] * self.filters[k].T).reshape(*pull.shape, width, DIMENSIONS)
            for j in range(width):
                np.add.at(embed, windows[rows, places[k] + j], to_vectors[:, :, j])
        return [embed, *filters, *bias, np.concatenate(most, axis=1).T @ miss, miss.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 3) -> Network:
    """Cross-entropy training by Adam; the same data give the same network."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
    zero = lambda n: np.zeros(n, np.float32)
    network = Network(
        languages,
        rng.normal(0, 1, (256, DIMENSIONS)).astype(np.float32),
        [draw(w * DIMENSIONS, FILTERS) for w in WIDTHS],
        [zero(FILTERS) for _ in WIDTHS],
        draw(FILTERS * len(WIDTHS), len(languages)),
        zero(len(languages)),
    )
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    step = 0
    for _ in range(PASSES):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), BATCH):
            some = order[k : k + BATCH]
            step += 1
            for weight, g, m, s in zip(network.weights, network.gradients(windows[some], labels[some]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                weight -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def cut(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows that cover every byte, the last one of a text filled
    up with spaces, and which text each window is of."""
    lengths = np.diff(offsets)
    count = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = (offsets[owner] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, flat[np.minimum(at, max(0, len(flat) - 1))], 32).astype(np.uint8), owner


def training_windows(labelled: DataFrame, per_language: int) -> list:
    """(lang, window) rows, about per_language for each language, or all there
    are: windows at all places of the texts, chosen by a hash of text and place."""
    count = F.ceil(F.length("text") / WINDOW)
    sizes = labelled.groupBy("lang").agg(F.sum(count).alias("windows"))
    share = sizes.select("lang", F.least(F.lit(1.0), per_language / F.col("windows")).alias("share"))
    windows = labelled.join(F.broadcast(share), "lang").select(
        "lang", "share", "text", F.explode(F.filter(F.sequence(F.lit(0), count.cast("int") - 1), _chosen)).alias("at")
    )
    return windows.select("lang", F.substr("text", F.col("at") * WINDOW + 1, F.lit(WINDOW)).alias("window")).orderBy("lang", "window").collect()


def _chosen(at: Column) -> Column:
    return F.pmod(F.xxhash64("text", at), F.lit(1_000_000)) < F.col("share") * 1_000_000


def fit(labelled: DataFrame, per_language: int = TRAINING_WINDOWS) -> Network | None:
    """A network from labelled(text, lang); None without any labelled text.
    Training data are bounded by per_language windows for each language, about."""
    usable = labelled.select("lang", "text").where("lang is not null and length(text) > 0")
    rows = training_windows(usable, per_language)
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    windows, owner = cut(*_flat([r[1] for r in rows]))
    number = np.array([languages.index(r[0]) for r in rows])
    return train(windows, number[owner], languages)


def _flat(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs(doc_id, text), from the
    text alone. score: the language's probability for a window of the text, as
    the geometric mean over all its windows. A text that is null or has no
    letter, or any text without a network, is `und` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for first, flat, offsets in chunks(batch.column(1)):
                n = len(offsets) - 1
                letters = batch.column(2).slice(first, n).to_numpy(zero_copy_only=False)
                names, score = np.array([UNKNOWN] * n, object), np.zeros(n)
                if net:
                    windows, owner = cut(flat, offsets)
                    total = np.zeros((n, len(net.languages)))
                    np.add.at(total, owner, net.classify(windows))
                    mean = total / np.maximum(1, np.bincount(owner, minlength=n))[:, None]
                    mean = np.exp(mean - mean.max(axis=1, keepdims=True))
                    mean /= mean.sum(axis=1, keepdims=True)
                    names[letters] = np.array(net.languages, object)[mean.argmax(axis=1)][letters]
                    score[letters] = mean.max(axis=1)[letters]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string"), lettered).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
