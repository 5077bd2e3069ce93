"""A recurrent language model that scores whole documents: a gated recurrent net with a class-factored output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.words import hashed_words

#: The net predicts this many frequent words one by one, in classes of this size.
WORDS, CLASS_SIZE = 2048, 64
CLASSES = WORDS // CLASS_SIZE

#: Other counted words are in so many classes of about equal weight, within which counts decide; one more has the rest.
COUNTED_CLASSES = 31
OUTPUTS = CLASSES + COUNTED_CLASSES + 1

#: About so many frequent words are known to every task with their counts; rarer words are looked up by a join.
COUNTED = 100_000

#: Texts are learnt in so many lanes at once, fewer where a stream of them would have less than so many windows.
HIDDEN, LANES, WINDOW, LEAST_WINDOWS = 24, 512, 16, 64

#: Each training text is learnt in one of the rounds of a pass, after which the tasks' nets are averaged.  A task has
#: about so many words in all rounds.
ROUNDS, TASK_WORDS, RATE = 4, 800_000, 0.03
END, RARE = 0, WORDS + COUNTED_CLASSES  # the first and the last word of the net


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place of ``x``."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithm of the chosen row's share in every column, with exponentials in place of ``x`` and their sums."""
    x += bias[:, None]
    x -= x.max(axis=0)
    logs = x[chosen, np.arange(len(chosen))]
    sums = np.exp(x, out=x).sum(axis=0)
    return logs - np.log(sums), x, sums


def _errors(chosen: np.ndarray, exponentials: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Shares less one for the chosen row: the gradient of the negative logarithm."""
    exponentials /= sums
    exponentials[chosen, np.arange(len(chosen))] -= 1
    return exponentials


class RecurrentNet:
    """Words are numbers: frequent ones below ``WORDS``, then one for each class of counted words and one for all others.

    States have a column for every lane or text, so that each gate is one stretch of memory.
    """

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "input": size(WORDS + COUNTED_CLASSES + 1, 3 * HIDDEN), "state": size(HIDDEN, 3 * HIDDEN), "class": size(HIDDEN, OUTPUTS), "class_bias": np.zeros(OUTPUTS, np.float32),
            "word": size(CLASSES, HIDDEN, CLASS_SIZE), "word_bias": np.zeros((CLASSES, CLASS_SIZE), np.float32),
        }

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, with the gates on the way to it; ``given`` has the input weights of the words."""
        kept = self.weights["state"].T @ state
        gates = _sigmoid(given[: 2 * HIDDEN] + kept[: 2 * HIDDEN])
        kept = kept[2 * HIDDEN :]
        new = gates[HIDDEN:] * kept
        new += given[2 * HIDDEN :]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:HIDDEN]
        after += new
        return after, gates, new, kept

    def log_probabilities(self, states: np.ndarray, words: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural logarithm of each word's probability: that of its class, times that within a class of frequent words.

        With ``gradients``, adds those of the negative sum and puts those of the states under "states".
        """
        w = self.weights
        classes = np.where(words < WORDS, words // CLASS_SIZE, words - WORDS + CLASSES)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        states, words, classes = np.take(states, order, axis=1), words[order], classes[order]
        logs, *shares = _softmax(w["class"].T @ states, w["class_bias"], classes)
        total = logs.astype(np.float64)
        if gradients is not None:
            wrong = _errors(classes, *shares)
            gradients["class"], gradients["class_bias"], of_states = states @ wrong.T, wrong.sum(axis=1), w["class"] @ wrong
        bounds = np.searchsorted(classes, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[c], bounds[c + 1])
            place = words[own] % CLASS_SIZE
            logs, *shares = _softmax(w["word"][c].T @ states[:, own], w["word_bias"][c], place)
            total[own] += logs
            if gradients is not None:
                wrong = _errors(place, *shares)
                gradients["word"][c], gradients["word_bias"][c] = states[:, own] @ wrong.T, wrong.sum(axis=1)
                of_states[:, own] += w["word"][c] @ wrong
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if gradients is not None:
            gradients["states"] = np.take(of_states, back, axis=1)
        return total[back]

    def gradients(self, words: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Of one window (time by lane, with one more word at its end), and the state after it."""
        given, goes_on = words[:-1], words[:-1] != END  # a new text starts from nothing
        steps, lanes = given.shape
        inputs = np.take(np.ascontiguousarray(self.weights["input"].T), given.ravel(), axis=1).reshape(-1, steps, lanes)
        before, after, new, kept = (np.empty((HIDDEN, steps, lanes), np.float32) for _ in range(4))
        gates = np.empty((2 * HIDDEN, steps, lanes), np.float32)
        for t in range(steps):
            before[:, t] = state * goes_on[t]
            state, gates[:, t], new[:, t], kept[:, t] = self.step(inputs[:, t], before[:, t])
            after[:, t] = state
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        self.log_probabilities(after.reshape(HIDDEN, -1), words[1:].ravel(), found)
        outer, later = found.pop("states").reshape(after.shape), np.zeros_like(state)
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        # how the state's error reaches the new part, and from there the gates
        to_new, to_update, to_reset = (1 - update) * (1 - new * new), (before - new) * update * (1 - update), kept * reset * (1 - reset)
        d_new, d_kept = np.empty_like(new), np.empty_like(inputs)
        for t in reversed(range(steps)):
            d = outer[:, t] + later
            np.multiply(d, to_new[:, t], out=d_new[:, t])
            np.multiply(d, to_update[:, t], out=d_kept[:HIDDEN, t])
            np.multiply(d_new[:, t], to_reset[:, t], out=d_kept[HIDDEN : 2 * HIDDEN, t])
            np.multiply(d_new[:, t], reset[:, t], out=d_kept[2 * HIDDEN :, t])
            later = (d * update[:, t] + self.weights["state"] @ d_kept[:, t]) * goes_on[t]
        d_kept = d_kept.reshape(3 * HIDDEN, -1)
        found["state"] = before.reshape(HIDDEN, -1) @ d_kept.T
        of_words = [*d_kept[: 2 * HIDDEN], *d_new.reshape(HIDDEN, -1)]
        found["input"] = np.stack([np.bincount(given.ravel(), values, len(found["input"])) for values in of_words], axis=1, dtype=np.float32, casting="same_kind")
        return found, state

    def train(self, streams: Iterable[np.ndarray], rate: float) -> int:
        """Truncated backpropagation over all words of the streams, whose number it returns.

        Windows follow each other in every lane and hand on their last state.
        """
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square, n, n_words = {k: np.zeros_like(w) for k, w in self.weights.items()}, 0, 0
        for stream in streams:
            n_lanes = min(LANES, len(stream) // (WINDOW * LEAST_WINDOWS) + 1)
            length = -(-(len(stream) - 1) // n_lanes)
            n_words += len(stream) - 1
            stream = np.pad(stream, (0, n_lanes * length + 1 - len(stream)), constant_values=END)
            lanes = np.stack([stream[i * length : (i + 1) * length + 1] for i in range(n_lanes)], axis=1)
            state = np.zeros((HIDDEN, n_lanes), np.float32)
            for start in range(0, length, WINDOW):
                found, state = self.gradients(lanes[start : start + WINDOW + 1], state)
                n += 1
                for k, g in found.items():
                    g = np.clip(g / n_lanes, -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-6)
        return n_words

    def text_scores(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log-probability of whole texts; each ends with ``END``, and its state is carried from start to end."""
        lengths = np.diff(begins)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        text = np.repeat(np.arange(len(lengths)), lengths)
        time = np.arange(len(words)) - begins[text]
        order = np.argsort(time * len(lengths) + rank[text])  # all first words, all second words, ...
        given = np.where(time == 0, END, np.roll(words, 1))[order]
        targets, scores, state, states = words[order], np.zeros(len(lengths)), np.zeros((HIDDEN, len(lengths)), np.float32), []
        inputs, scored, place = np.ascontiguousarray(self.weights["input"].T), 0, 0
        for active in np.bincount(time):
            state = self.step(np.take(inputs, given[place : place + active], axis=1), state[:, :active])[0]
            states.append(state)
            place += active
            if place - scored > 1 << 13 or place == len(words):  # about what fits the processor's cache
                logs = self.log_probabilities(np.concatenate(states, axis=1), targets[scored:place])
                scores += np.bincount(text[order[scored:place]], logs, len(lengths))
                scored, states = place, []
        return scores


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each hashed word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, _ in hashed_words(batch.column(0), 1 << 22):
                words, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trained(learnt: DataFrame, numbered: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], n_tokens: int, passes: int) -> RecurrentNet:
    """A net that has learnt from all texts: tasks train on their own texts, and only averaged weights leave Spark."""
    net, n_tasks = RecurrentNet(), max(1, n_tokens // TASK_WORDS)

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, words, begins in hashed_words(batch.column(0), 1 << 22):
                yield np.concatenate([[END], np.insert(numbered(words)[0], begins[1:], END)])

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        weights = np.stack([np.frombuffer(w, np.float32) for w in rows["weights"]])
        mean = np.average(weights, axis=0, weights=rows["n"]).astype(np.float32)
        return rows[:1].assign(n=rows["n"].sum(), weights=[mean.tobytes()])

    rounds = passes * ROUNDS if n_tokens else 0
    for i in range(rounds):
        rate = RATE * (1 - i / rounds)

        def train(batches: Iterator[pa.RecordBatch], net: RecurrentNet = net, rate: float = rate) -> Iterator[pa.RecordBatch]:
            n, team = net.train(streams(batches), rate), TaskContext.get().partitionId() // 64
            for name, w in net.weights.items() if n else ():
                parts = [w.ravel()[a : a + 4096].tobytes() for a in range(0, w.size, 4096)]
                same = lambda value: [value] * len(parts)
                yield pa.RecordBatch.from_pydict({"team": same(team), "name": same(name), "part": range(len(parts)), "n": same(n), "weights": parts})

        own = learnt.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i % ROUNDS).select("text").coalesce(n_tasks)
        trained = own.mapInArrow(train, columns := "team long, name string, part long, n long, weights binary")
        # first over the tasks of a team, then over the teams
        rows = trained.groupBy("team", "name", "part").applyInPandas(average, columns).groupBy("name", "part").applyInPandas(average, columns)
        rows = rows.orderBy("name", "part").collect()
        for name, w in net.weights.items() if rows else ():
            net.weights[name] = np.frombuffer(b"".join(r.weights for r in rows if r.name == name), np.float32).reshape(w.shape).copy()
    return net


def frequent_words(counts: DataFrame) -> pd.DataFrame:
    """``word, n``: the most frequent words, up to ``COUNTED``, by falling count; of words with one count all or none."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(COUNTED).toPandas()
    enough = sizes["n"][sizes["count"].cumsum() <= COUNTED]
    least = int(enough.min()) if len(enough) else 1 << 62
    return counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def score_texts(docs: DataFrame, training: Column, passes: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every whole text.

    Words and one end per text are tokens, A-Z counts as a-z, and a null text has the end alone.  The model learns
    from the rows where ``training`` holds, ``passes`` times.  ``base_score`` is the log10 probability by smoothed word counts.
    ``score`` is that of the recurrent net, which predicts frequent words one by one and other words by their class,
    within which counts decide.  Rows that repeat an id share the sum of their rare words, so ids should be
    unique; null ids are scored without theirs.  An empty table gives an empty one, and without training texts the net
    has learnt nothing.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), training.alias("training"))
    learnt = texts.where("training")
    counts = stored(word_counts(learnt), "language_model")
    n_texts = learnt.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts)
    frequency = top["n"].to_numpy()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    known, known_count = top["word"].to_numpy().view(np.uint64)[order], frequency[order]
    # 0 is the end of a text, then come the words predicted one by one, then the classes of the others
    classed = frequency[WORDS - 1 :].cumsum()
    other = np.minimum(classed * COUNTED_CLASSES // max(classed[-1:].sum(), 1), COUNTED_CLASSES - 1)
    number = np.concatenate([np.arange(1, min(WORDS, len(top) + 1)), WORDS + other]).astype(np.int64)
    class_total = np.bincount(other, frequency[WORDS - 1 :], COUNTED_CLASSES)
    number = number[order]
    total, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    rare_total = n_words - int(frequency.sum()) + n_distinct - len(top) + 1

    def numbered(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The net's number of each word and its count; rarer words have the last number and 0."""
        if not len(known):
            return np.full(len(words), RARE), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = known[at] == words
        return np.where(found, number[at], RARE), np.where(found, known_count[at], 0)

    net = _trained(learnt, numbered, total, passes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, begins in hashed_words(batch.column(1), 1 << 23):
                numbers, n = numbered(words)
                ends = begins[1:]
                numbers, n = np.insert(numbers, ends, END), np.insert(n, ends, n_texts)
                begins = begins + np.arange(len(begins))
                text = np.repeat(np.arange(last - first), np.diff(begins))
                of_text = lambda values: np.bincount(text, values, last - first)
                rare, middle = numbers == RARE, (numbers >= WORDS) & (numbers < RARE)
                base = of_text(np.where(rare, 0, np.log10(n + 1)))
                shares = np.log10(n[middle] / class_total[numbers[middle] - WORDS])
                within = np.bincount(text[middle], shares, last - first) - of_text(rare) * np.log10(rare_total)
                values = [np.diff(begins), of_text(n > 0).astype(np.int64), base, net.text_scores(numbers, begins) / np.log(10) + within]
                columns = [batch.column(0).slice(first, last - first), *map(pa.array, values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base", "net"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, words, begins in hashed_words(batch.column(1), 1 << 22):
                rare = numbered(words)[1] == 0
                owners = np.repeat(ids[first:last], np.diff(begins))[rare]
                yield pa.RecordBatch.from_arrays([pa.array(owners).cast(pa.int64()), pa.array(words[rare].view(np.int64))], ["doc_id", "word"])

    rare = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(rare_words, "doc_id long, word long").join(counts, "word")
    rare = rare.groupBy("doc_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count("*").alias("rare_known"))
    scored = texts.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, net double")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("net") + rare_log).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihoods of all documents of the folder; one in seven is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_texts(docs, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])
