"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climagrid.llm.slicing import pieces
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.session import ship_package

UNDETERMINED = "und"
LONGEST = 24             # bytes that the network reads at once; longer words are read in parts
CONTEXT = 4              # bytes on either side of a part that are read, but not counted
WORDS_EACH = 10_000      # readings of each language's words in one pass, at least
PART_WORDS = 100_000     # readings of words from which one task learns
TURNS = 8                # how often the tasks' networks are averaged
STEPS = 1 << 16          # scores are counted in so many steps
MARGIN = 0.75            # good texts outside a sample may score so much lower than those in it
CACHE_WORDS = 250_000
HIDDEN, EMBEDDED = 16, 12
GROUP = 512              # words that the network reads side by side
PAD = 0


class Network:
    """A gated recurrent unit in each direction; a softmax labels every byte of a word."""

    def __init__(self, labels: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.labels = labels
        # Both directions at once: the first axis is the direction.  Gates: update, reset, new.
        self.weights = {
            "embed": rng.normal(0, 0.5, (256, EMBEDDED)).astype(np.float32),
            "input": draw(2, EMBEDDED, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "gates": draw(2, HIDDEN, 2 * HIDDEN), "new": draw(2, HIDDEN, HIDDEN),
            "out": draw(2 * HIDDEN, len(labels)), "out_bias": np.zeros(len(labels), np.float32)}

    def forward(self, words: np.ndarray, keep: bool = False):
        """Label probabilities (word, position, label) of words padded with PAD at the end."""
        w, (n, length) = self.weights, words.shape
        both = np.stack((words, words[:, ::-1]))
        table = w["embed"] @ w["input"] + w["bias"]              # direction, byte, gates
        state = np.zeros((2, n, HIDDEN), np.float32)
        states, steps = np.empty((2, n, length, HIDDEN), np.float32), []
        side = np.arange(2)[:, None]
        for t in range(length):
            byte = both[:, :, t]
            x = table[side, byte]
            gates = _sigmoid(x[..., :2 * HIDDEN] + state @ w["gates"])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN:] + (reset * state) @ w["new"])
            live = (byte != PAD)[..., None]
            new_state = state + update * (new - state)
            after = new_state if live.all() else np.where(live, new_state, state)
            if keep:
                steps.append((byte, state, update, reset, new, live))
            state = states[:, :, t] = after
        features = np.concatenate((states[0], states[1][:, ::-1]), axis=-1)
        scores = features @ w["out"] + w["out_bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        scores /= scores.sum(-1, keepdims=True)
        return (scores, features, steps) if keep else scores

    def gradients(self, words: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions, each times its word's weight."""
        w, (n, length) = self.weights, words.shape
        scores, features, steps = self.forward(words, keep=True)
        real = (words != PAD)[..., None]
        error = scores.copy()
        error[np.arange(n), :, label] -= 1
        error *= real / real.sum()
        if weight is not None:
            error *= weight[:, None, None]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = np.einsum("nth,ntl->hl", features, error, optimize=True)
        grads["out_bias"] = error.sum((0, 1))
        back = error @ w["out"].T
        back = np.stack((back[..., :HIDDEN], back[:, ::-1, HIDDEN:]))
        into = np.zeros((2, 256, 3 * HIDDEN), np.float32)
        found = np.empty((2, length, n, 3 * HIDDEN), error.dtype)
        carry = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(length)):
            byte, state, update, reset, new, live = steps[t]
            carry = carry + back[:, :, t]
            step = carry * live
            d_new = step * update * (1 - new * new)
            through = d_new @ w["new"].transpose(0, 2, 1)
            d_gates = np.concatenate((step * (new - state) * update * (1 - update),
                                      through * state * reset * (1 - reset)), axis=-1)
            grads["new"] += (reset * state).transpose(0, 2, 1) @ d_new
            grads["gates"] += state.transpose(0, 2, 1) @ d_gates
            found[:, t, :, :2 * HIDDEN], found[:, t, :, 2 * HIDDEN:] = d_gates, d_new
            carry = (carry - step * update + through * reset + d_gates @ w["gates"].transpose(0, 2, 1))
        for side, read in enumerate((words, words[:, ::-1])):
            at = read.T.ravel()
            order = np.argsort(at, kind="stable")
            values, first = np.unique(at[order], return_index=True)
            into[side, values] = np.add.reduceat(found[side].reshape(-1, 3 * HIDDEN)[order], first)
        grads["input"] = w["embed"].T @ into
        grads["bias"] = into.sum(1, keepdims=True)
        grads["embed"] = (into @ w["input"].transpose(0, 2, 1)).sum(0)
        return grads

    def train(self, words: np.ndarray, label: np.ndarray, weight: np.ndarray, passes: int = 3, batch: int = 512,
              rate: float = 0.01, seed: int = 5) -> None:
        """Adam over shuffled batches of words of like length, with a falling rate."""
        rng, moments, step = np.random.default_rng(seed), {}, 0
        lengths = (words != PAD).sum(1)
        total = passes * -(-len(words) // batch)
        for _ in range(passes):
            order = rng.permutation(len(words))
            order = order[np.argsort(lengths[order], kind="stable")]
            for start in rng.permutation(np.arange(0, len(order), batch)):
                chosen = order[start:start + batch]
                step += 1
                part = words[chosen, :lengths[chosen].max()]
                for k, g in self.gradients(part, label[chosen], weight[chosen]).items():
                    m, v = moments.get(k, (0.0, 0.0))
                    moments[k] = m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                    self.weights[k] -= (rate * (1 - step / (total + 1)) * (m / (1 - 0.9 ** step))
                                        / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def padded(words: list[bytes]) -> np.ndarray:
    """Words of at most LONGEST bytes as rows of byte values."""
    width = max(map(len, words), default=1)
    return np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)


def parts_of(word: bytes) -> list[tuple[bytes, int, int]]:
    """(part, first, end): a word in parts of at most LONGEST bytes, each with the positions that it counts for.

    Parts overlap, so every position but those at the ends of the word has context on both sides."""
    if len(word) <= LONGEST:
        return [(word, 0, len(word))]
    starts = range(0, len(word) - 2 * CONTEXT, LONGEST - 2 * CONTEXT)
    return [(word[i:i + LONGEST], CONTEXT if i else 0, LONGEST - CONTEXT if i < starts[-1] else len(word) - i)
            for i in starts]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def words_of(text: str) -> list[bytes]:
    """Lower-case words as bytes."""
    return text.lower().replace("\0", " ").encode().split()


def _known(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(text, lang) of the rows that have both."""
    return labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, or part of a long word, stands in texts of each language."""
    def counted() -> pa.RecordBatch:
        rows = [(lang, part, n) for lang, words in found.items() for word, n in words.items() for part, _, _ in parts_of(word)]
        langs, parts, times = zip(*rows) if rows else ((), (), ())
        return pa.record_batch({"lang": pa.array(langs, pa.string()), "word": pa.array(parts, pa.binary()),
                                "times": pa.array(times, pa.int64())})

    found: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found[lang].update(words_of(text))
        if sum(map(len, found.values())) > CACHE_WORDS:
            yield counted()
            found.clear()
    yield counted()


def train_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """A network trained on every word of all documents with text and language; None if there are none.

    Each different word of a language is read at least once and weighs as much as its share of that
    language's words, so a frequent language is not favoured; frequent words are read more often instead
    of weighing much more.  Tasks learn from parts of the words; their networks are averaged ``TURNS`` times.
    """
    ship_package(labelled.sparkSession)
    words = materialized(_known(labelled, text_col, lang_col).mapInArrow(_count_words, "lang string, word binary, times long")
                         .groupBy("lang", "word").agg(F.sum("times").alias("times")))
    sizes = materialized(words.groupBy(F.col("lang").alias("of")).agg(
        F.sum("times").alias("total"), F.greatest(F.count("*") / 4, F.lit(WORDS_EACH)).alias("readings")))
    labels = sorted(row["of"] for row in sizes.collect())
    if not labels:
        return None
    share = F.col("times") / F.col("total")
    readings = F.ceil(share * F.col("readings")).cast("int")
    read = words.join(bounded_broadcast(sizes), F.col("lang") == F.col("of")).select(
        "lang", "word", (share / readings).alias("weight"), F.explode(F.sequence(F.lit(1), readings)).alias("reading"))
    count = read.count()
    parts = -(-count // PART_WORDS)
    place = F.xxhash64("lang", "word", "reading")
    read = materialized(read.select("lang", "word", (F.col("weight") * (count / len(labels))).alias("weight"),
                                    F.pmod(place, F.lit(TURNS)).alias("turn"),
                                    F.pmod(F.xxhash64(place), F.lit(parts)).alias("part")))
    passes = max(1, round(6 * WORDS_EACH * len(labels) / count))
    network = Network(labels)
    for turn in range(TURNS):
        rate = 0.01 * (1 - turn / TURNS)

        def learn(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            table = table.sort_by([("word", "ascending"), ("lang", "ascending")])
            label = np.searchsorted(network.labels, table.column("lang").to_pylist())
            network.train(padded(table.column("word").to_pylist()), label,
                          table.column("weight").to_numpy().astype(np.float32), passes, rate=rate)
            return pa.table({"part": [key[0].as_py()], "weights": [pickle.dumps(network.weights)]})

        learned = read.filter(F.col("turn") == turn).repartition(parts, "part").groupBy("part").applyInArrow(
            learn, "part long, weights binary").collect()
        if learned:
            found = [pickle.loads(row["weights"]) for row in sorted(learned, key=lambda row: row["part"])]
            network.weights = {k: np.mean([w[k] for w in found], axis=0) for k in network.weights}
    return network


def train_with_least_score(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           lang_col: str = "lang") -> tuple[Network | None, float]:
    """A network trained on nine tenths of the labelled documents, and the least score to trust.

    All the others, whose labels the network has not seen, tell the score (see ``least_score``).
    """
    held_out = F.pmod(F.xxhash64(text_col, F.col(id_col).cast("string")), F.lit(10)) == 0
    network = train_network(labelled.filter(~held_out), text_col, lang_col)
    if network is None:
        return None, 0.0
    model = labelled.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            langs, scores = reader.judge(batch.column(0).to_pylist())
            right = [a == b for a, b in zip(langs, batch.column(1).to_pylist())]
            yield pa.record_batch({"score": pa.array(scores, pa.float64()), "right": pa.array(right, pa.bool_())}).filter(
                pa.array([x != UNDETERMINED for x in langs], pa.bool_()))

    rows = (_known(labelled.filter(held_out), text_col, lang_col).mapInArrow(score, "score double, right boolean")
            .groupBy((F.ceil(F.col("score") * STEPS) / STEPS).alias("score"), "right").count().collect())
    return network, least_score([(row["score"], row["right"]) for row in rows], [row["count"] for row in rows])


def least_score(judged: list[tuple[float, bool]], times: list[int] | None = None) -> float:
    """From (score, right) of labels, each found once or so many ``times``: the score up to which wrong ones outnumber right ones by the
    most, but at least MARGIN of the lowest score of a right one."""
    least = MARGIN * min((score for score, right in judged if right), default=0.0)
    most = ahead = 0
    for (score, right), n in sorted(zip(judged, times or [1] * len(judged))):
        ahead += -n if right else n
        if ahead > most:
            most, least = ahead, max(least, float(np.nextafter(score, 1)))
    return least


class Reader:
    """Pools the labels of all positions of a text; each different word is run once."""

    def __init__(self, network: Network | None):
        self.network = network
        self.forget()

    def judge(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language and score of each text."""
        texts = [t or "" for t in texts]
        langs, scores = [], []
        for a, b in pieces(texts) if self.network else [(0, len(texts))]:
            found = self.probabilities([words_of(t) for t in texts[a:b]]) if self.network else [None] * b
            for text, row in zip(texts[a:b], found):
                known = row is not None and has_letter(text)
                langs.append(self.network.labels[int(row.argmax())] if known else UNDETERMINED)
                scores.append(float(row.max()) if known else 0.0)
        return langs, scores

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.network.labels) if self.network else 0), np.float32)

    def learn(self, words: list[bytes]) -> None:
        """Sum the label probabilities over the positions of new words."""
        parts = [(part, first, end, k) for k, w in enumerate(words) for part, first, end in parts_of(w)]
        parts.sort(key=lambda part: len(part[0]))
        sums = np.zeros((len(words), len(self.network.labels)), np.float32)
        for start in range(0, len(parts), GROUP):
            group, first, end, owner = zip(*parts[start:start + GROUP])
            rows = padded(list(group))
            place = np.arange(rows.shape[1])
            counted = (place >= np.array(first)[:, None]) & (place < np.array(end)[:, None])
            np.add.at(sums, list(owner), (self.network.forward(rows) * counted[..., None]).sum(1))
        first, end = len(self.known), len(self.known) + len(words)
        self.known.update(zip(words, range(first, end)))
        if end > len(self.sums):
            self.sums = np.concatenate((self.sums, np.zeros((end, sums.shape[1]), np.float32)))
        self.sums[first:end] = sums

    def probabilities(self, texts: list[list[bytes]]) -> np.ndarray:
        """The mean over all positions of each text; zero for a text without any."""
        if len(self.known) > CACHE_WORDS:
            self.forget()
        words = list(chain.from_iterable(texts))
        self.learn(list(set(words).difference(self.known)))
        index = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ends = np.cumsum([0] + [len(words) for words in texts])
        total = np.zeros((len(texts), self.sums.shape[1]))
        some = np.flatnonzero(np.diff(ends))
        if len(some):
            total[some] = np.add.reduceat(self.sums[index].astype(np.float64), ends[some])
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def identify_language(docs: DataFrame, network: Network | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) per input row, from the whole text alone.

    The network reads each white-space separated word in both directions and labels every byte;
    the document gets the language with the highest mean probability, which is its score.  A text
    that is NULL or has no letter is ``und`` with score 0, and so is all without a network.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            langs, scores = reader.judge(batch.column(1).to_pylist())
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(langs, pa.string()),
                                   "score": pa.array(scores, pa.float64())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: Network | None, least_score: float = 0.0,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with their columns, whose language is known with ``least_score``.

    Without a network, no language can be told, and every text with a letter stays.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(network)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            if reader.network:
                stay = [x != UNDETERMINED and s >= least_score for x, s in zip(*reader.judge(texts))]
            else:
                stay = [has_letter(t) for t in texts]
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
