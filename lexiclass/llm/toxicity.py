"""Scoring texts for toxicity with a bidirectional recurrent network.

A word enters the network as a vector learned for the word itself, if training
met it often enough, next to the average of vectors learned for its character
trigrams. Gated recurrent units read windows of words in both directions,
attention weighs their states, and one output unit turns the weighted sum into a
probability. The windows overlap and cover the whole text, whose score is that
of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lexiclass.llm.subwords import sample_labelled
from lexiclass.sources.tables import DOCUMENT_LABELS, DOCUMENTS, read_table

# A document counts as toxic from this score on.
TOXIC_SCORE = 0.3
# Words in a window, and from the start of one window to that of the next.
WINDOW = 32
STRIDE = 16
WORD_SIZE = CHARACTER_SIZE = STATES = 8
TRIGRAM_BITS = 14
# Words get a vector of their own from this many training documents on.
LEAST_DOCUMENTS = 4
# The network learns from about this many labelled documents, chosen by hash. Of
# those with over EXCERPTS * EXCERPT_BYTES it sees evenly spaced excerpts.
TRAINING_DOCUMENTS = 3000
EXCERPTS = 64
EXCERPT_BYTES = 256
EPOCHS = 12
# The rounds before which all windows are scored anew, to find the worst ones.
RANKED_BEFORE = (1, 2, 4, 8)
BATCH = 64
LEARNING_RATE = 0.1
# Bytes handled at a time, which bounds a task's memory. Parts of a longer text
# overlap by about so many bytes, more than a window of usual words.
PART = 1 << 18
PART_OVERLAP = 1 << 10

# Letters, digits and every byte of a longer UTF-8 character belong to words.
FOLDED = np.zeros(256, np.uint8)
for _first, _last in (b"09", b"az", (128, 255)):
    FOLDED[_first:_last + 1] = np.arange(_first, _last + 1)
FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
# One random number per byte value and place in a word (from 64 on, places repeat).
BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 63, (64, 256), np.uint64).ravel()
TRIGRAM_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """Distinct words with their trigrams, and windows of places among them.

    Place ``len(hashes)`` stands for no word: a window has it after the end of
    its text and where a word only repeats the one before. ``text`` is the number
    of the text that a window belongs to.
    """

    hashes: np.ndarray
    trigrams: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    text: np.ndarray


def text_parts(text: str | None) -> Iterator[bytes]:
    """A text in overlapping parts of bounded size, cut between words if it has any."""
    data, at = (text or "").encode("utf-8", "replace"), 0
    while len(data) - at > PART:
        end = data.rfind(b" ", at + PART // 2, at + PART)
        end = end if end > 0 else at + PART
        yield data[at:end]
        start = data.rfind(b" ", end - PART_OVERLAP, end - PART_OVERLAP // 2)
        at = start if start > 0 else end - PART_OVERLAP
    yield data[at:]


def read_words(parts: list[bytes]) -> Words:
    """Words and windows of several texts; a text without words has one empty window."""
    data = FOLDED[np.frombuffer(b"\0" + b"\0".join(parts) + b"\0\0", np.uint8)]
    inside = data > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    letters = np.flatnonzero(inside)
    first = np.cumsum(sizes) - sizes
    places = np.arange(len(letters)) - np.repeat(first, sizes)
    hashes = BYTE_HASHES[(places & 63) << 8 | data[letters]]
    hashes = np.add.reduceat(hashes, first) if len(first) else hashes
    distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)

    sizes_of, offsets = sizes[at], np.cumsum(sizes[at]) - sizes[at]
    begin = np.repeat(starts[at] - 1 - offsets, sizes_of) + np.arange(sizes_of.sum())
    wide = data.astype(np.uint32)
    trigrams = (wide[begin] | wide[begin + 1] << 8 | wide[begin + 2] << 16) * TRIGRAM_MIX

    ends = np.cumsum([len(part) + 1 for part in parts])
    until = np.searchsorted(starts, ends, "right")
    since = np.r_[0, until[:-1]]
    counts = np.maximum(1, -(-(until - since - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(parts)), counts)
    begins = since[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    places = begins[:, None] + np.arange(WINDOW)
    again = np.append(False, word[1:] == word[:-1])[:len(word)]
    again[since[since < len(word)]] = False
    word = np.append(np.where(again, len(distinct), word), len(distinct))
    windows = word[np.where(places < until[text][:, None], places, len(word) - 1)]
    return Words(distinct, (trigrams >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int32), offsets, windows, text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def sum_rows(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the rows with equal keys, in the order of the keys."""
    order = np.argsort(keys, kind="stable")
    return np.add.reduceat(rows[order], np.flatnonzero(np.diff(keys[order], prepend=-1)))


def last_by_text(text: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The window of greatest rank in every text."""
    order = np.lexsort((rank, text))
    return order[np.append(np.diff(text[order]) > 0, True)]


def selected(words: Words, chosen: np.ndarray) -> Words:
    """Some windows, with no other words than theirs and the place for none."""
    none = len(words.hashes)
    places, windows = np.unique(np.append(words.windows[chosen], none), return_inverse=True)
    places = places[:-1]
    sizes = np.diff(words.offsets, append=len(words.trigrams))[places]
    offsets = np.cumsum(sizes) - sizes
    at = np.repeat(words.offsets[places] - offsets, sizes) + np.arange(sizes.sum())
    return Words(words.hashes[places], words.trigrams[at], offsets,
                 windows[:-1].reshape(len(chosen), WINDOW), words.text[chosen])


class ToxicityNetwork:
    """The network's weights, how it scores windows, and how it learns from them.

    ``vocabulary`` holds the sorted hashes of the words with a vector of their
    own; the last vector stands for all others.
    """

    def __init__(self, vocabulary: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return random.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.vocabulary = vocabulary
        self.weights = {
            "words": 0.1 * start(len(vocabulary) + 1, WORD_SIZE),
            "trigrams": 0.3 * start(1 << TRIGRAM_BITS, CHARACTER_SIZE) * 2 ** (TRIGRAM_BITS / 2),
            "inputs": start(WORD_SIZE + CHARACTER_SIZE, 6 * STATES),
            "biases": np.zeros(6 * STATES, np.float32),
            "states": start(2, STATES, 3 * STATES),
            "attention": np.zeros(2 * STATES, np.float32),
            "output": 0.1 * start(2 * STATES, 1)[:, 0],
            "offset": np.full(1, -2, np.float32)}

    def known(self, words: Words) -> np.ndarray:
        """The row of each word's own vector."""
        if not len(self.vocabulary):
            return np.zeros(len(words.hashes), int)
        at = np.searchsorted(self.vocabulary, words.hashes)
        found = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == words.hashes
        return np.where(found, at, len(self.vocabulary))

    def word_inputs(self, words: Words) -> np.ndarray:
        """Both vectors of every distinct word side by side, and zeros for no word."""
        vectors = np.zeros((len(words.hashes) + 1, WORD_SIZE + CHARACTER_SIZE), np.float32)
        if len(words.hashes):
            sizes = np.diff(words.offsets, append=len(words.trigrams))
            vectors[:-1, :WORD_SIZE] = self.weights["words"][self.known(words)]
            vectors[:-1, WORD_SIZE:] = np.add.reduceat(
                self.weights["trigrams"][words.trigrams], words.offsets) / sizes[:, None]
        return vectors

    def read(self, inputs: np.ndarray, windows: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each word, (window, word, state): first those of the
        reading forwards, then backwards. Fills ``steps`` for learning."""
        projected = (inputs @ self.weights["inputs"] + self.weights["biases"]).reshape(-1, 2, 3 * STATES)
        forwards, backwards = np.ascontiguousarray(projected[:, 0]), np.ascontiguousarray(projected[:, 1])
        states = np.empty((len(windows), WINDOW, 2 * STATES), np.float32)
        state = np.zeros((2, len(windows), STATES), np.float32)
        for t in range(WINDOW):
            own = np.stack([forwards[windows[:, t]], backwards[windows[:, -1 - t]]])
            recurrent = state @ self.weights["states"]
            gates = sigmoid(own[..., :2 * STATES] + recurrent[..., :2 * STATES])
            keep, reset = gates[..., :STATES], gates[..., STATES:]
            fresh = np.tanh(own[..., 2 * STATES:] + reset * recurrent[..., 2 * STATES:])
            if steps is not None:
                steps.append((state, keep, reset, fresh, recurrent[..., 2 * STATES:]))
            state = fresh + keep * (state - fresh)
            states[:, t, :STATES], states[:, -1 - t, STATES:] = state
        return states

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention per word, the weighted states and the probability per window."""
        attention = np.exp(np.clip(states @ self.weights["attention"], -30, 30))
        attention /= attention.sum(1, keepdims=True)
        pooled = np.einsum("bt,bts->bs", attention, states)
        return attention, pooled, sigmoid(pooled @ self.weights["output"] + self.weights["offset"])

    def score_windows(self, words: Words) -> np.ndarray:
        return self.pool(self.read(self.word_inputs(words), words.windows))[2]

    def learn(self, words: Words, chosen: np.ndarray, labels: np.ndarray, squares: dict) -> None:
        """One step of stochastic gradient descent on some windows.

        The steeper a weight's slopes have been so far, as ``squares`` tell, the
        shorter its step.
        """
        words = selected(words, chosen)
        inputs, windows, steps = self.word_inputs(words), words.windows, []
        states = self.read(inputs, windows, steps)
        attention, pooled, scores = self.pool(states)

        error = ((scores - labels) / len(chosen)).astype(np.float32)
        to_pooled = error[:, None] * self.weights["output"]
        to_attention = np.einsum("bs,bts->bt", to_pooled, states)
        to_attention = attention * (to_attention - (attention * to_attention).sum(1, keepdims=True))
        to_states = attention[..., None] * to_pooled[:, None] + to_attention[..., None] * self.weights["attention"]
        slopes = {"output": pooled.T @ error, "offset": error.sum(keepdims=True),
                  "attention": np.einsum("bt,bts->s", to_attention, states)}

        recurrent_weights = self.weights["states"]
        slopes["states"] = np.zeros_like(recurrent_weights)
        to_projected = np.empty((len(chosen), WINDOW, 2, 3 * STATES), np.float32)
        back = np.zeros((2, len(chosen), STATES), np.float32)
        for t in reversed(range(WINDOW)):
            state, keep, reset, fresh, recurrent = steps[t]
            back = back + np.stack([to_states[:, t, :STATES], to_states[:, -1 - t, STATES:]])
            to_fresh = back * (1 - keep) * (1 - fresh ** 2)
            to_keep = back * (state - fresh) * keep * (1 - keep)
            to_reset = to_fresh * recurrent * reset * (1 - reset)
            own = np.concatenate([to_keep, to_reset, to_fresh], axis=2)
            through = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=2)
            to_projected[:, t, 0], to_projected[:, -1 - t, 1] = own
            slopes["states"] += state.transpose(0, 2, 1) @ through
            back = back * keep + through @ recurrent_weights.transpose(0, 2, 1)
        to_projected = sum_rows(windows.ravel(), to_projected.reshape(windows.size, -1))
        slopes["inputs"], slopes["biases"] = inputs.T @ to_projected, to_projected.sum(0)
        to_inputs = (to_projected @ self.weights["inputs"].T)[:len(words.hashes)]
        sizes = np.diff(words.offsets, append=len(words.trigrams))
        for name, rows, slope in (
                ("words", self.known(words), to_inputs[:, :WORD_SIZE]),
                ("trigrams", words.trigrams, np.repeat(to_inputs[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))):
            if len(rows):
                slopes[name] = np.unique(rows), sum_rows(rows, slope)
        for name, slope in slopes.items():
            rows, slope = slope if isinstance(slope, tuple) else (slice(None), slope)
            squares[name][rows] += slope ** 2
            self.weights[name][rows] -= LEARNING_RATE * slope / np.sqrt(squares[name][rows])

    def fit(self, words: Words, labels: np.ndarray, seed: int = 5) -> None:
        """Learn from texts with labels (0 or 1).

        A toxic text need not be toxic throughout. So each round learns from the
        window of every text that looked worst so far, and from a random one of
        the texts that aren't toxic.
        """
        random = np.random.default_rng(seed)
        squares = {name: np.full_like(w, 1e-6) for name, w in self.weights.items()}
        rank = random.random(len(words.text))
        for epoch in range(EPOCHS):
            if epoch in RANKED_BEFORE:
                rank = self.score_windows(words)
            worst, other = (last_by_text(words.text, value) for value in (rank, random.random(len(rank))))
            chosen = np.concatenate([worst, other[labels == 0]])
            for batch in np.array_split(random.permutation(chosen), -(-len(chosen) // BATCH)):
                self.learn(words, batch, labels[words.text[batch]], squares)


def learned_vocabulary(words: Words) -> np.ndarray:
    """Sorted hashes of the words that stand in enough of the texts."""
    places = len(words.hashes) + 1
    found = np.unique(np.repeat(words.text, WINDOW).astype(np.int64) * places + words.windows.ravel())
    return words.hashes[np.bincount(found % places, minlength=places)[:-1] >= LEAST_DOCUMENTS]


def excerpts(text: str | None) -> list[bytes]:
    """A whole text, or evenly spaced parts of a long one."""
    data = (text or "").encode("utf-8", "replace")
    if len(data) <= EXCERPTS * EXCERPT_BYTES:
        return [data]
    return [data[at:at + EXCERPT_BYTES]
            for at in np.linspace(0, len(data) - EXCERPT_BYTES, EXCERPTS).astype(int)]


def fit_network(labelled: DataFrame) -> ToxicityNetwork:
    """Train on (text, label) rows, few enough for Spark's driver to hold.

    ``sample_labelled`` bounds their number and excerpts their size. Without
    rows every text gets the same low score.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([excerpts(text.as_py()) for text in batch.column(0)], pa.list_(pa.binary())),
                 batch.column(1).cast(pa.float32())], ["parts", "label"])

    table = labelled.select("text", "label").mapInArrow(cut, "parts array<binary>, label float").toArrow()
    # A fixed order of the texts, whatever order Spark returned them in.
    rows = sorted(zip(table["parts"].to_pylist(), table["label"].to_pylist()))
    if not rows:
        return ToxicityNetwork(np.array([], np.uint64))
    words = read_words([part for parts, _ in rows for part in parts])
    owner = np.repeat(np.arange(len(rows)), [len(parts) for parts, _ in rows])
    words = replace(words, text=owner[words.text])
    network = ToxicityNetwork(learned_vocabulary(words))
    network.fit(words, np.array([label for _, label in rows], np.float32))
    return network


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels no network learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityNetwork:
    """Learn toxicity (0 or 1) from labelled documents that are not held out."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out())
    return fit_network(sample_labelled(docs, usable, "toxic", documents=TRAINING_DOCUMENTS))


def score_texts(network: ToxicityNetwork, texts: list[str | None]) -> np.ndarray:
    """The score of the worst window of every whole text."""
    scores = np.zeros(len(texts))
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for part in text_parts(text):
            parts.append(part)
            owners.append(i)
            size += len(part)
            if size >= PART:
                words = read_words(parts)
                np.maximum.at(scores, np.array(owners)[words.text], network.score_windows(words))
                parts, owners, size = [], [], 0
    if parts:
        words = read_words(parts)
        np.maximum.at(scores, np.array(owners)[words.text], network.score_windows(words))
    return scores


def score_toxicity(docs: DataFrame, network: ToxicityNetwork, into: str = "score",
                   text: str = "text") -> DataFrame:
    """Add the probability that a text is toxic, from 0 to 1, to its row.

    A null or empty text gets what the network says of a window without words.
    A column that already has the name ``into`` is replaced.
    """
    kept = docs.drop(into)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(network, batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, into])

    return kept.mapInArrow(scored, StructType([*kept.schema.fields, StructField(into, DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; returns doc_id, held_out, score and predicted (0, 1)."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    network = fit_toxicity_model(docs, read_table(spark, data_dir, DOCUMENT_LABELS))
    return score_toxicity(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
