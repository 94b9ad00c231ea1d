"""Score texts with a log-bilinear neural language model trained by noise-contrastive estimation.

Words are counted over all training documents. Every frequent word has learned vectors of its own, as
context and as target. Rare words share vectors by their ending, and only there a word's count gives its
part of the probability. Neighbours in frequency form groups: the network predicts the next word's group
from the words before it, then the word within the group, so both levels are normalised by small matrix
products. Every task trains on its own documents; each word's changes are averaged over the tasks that saw it.
Training covers the whole corpus and only one set of parameters reaches the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendweave.llm.batches import stored, text_bytes, to_batches

END = b""
ENDING_CLASSES = 64


class Parameters(NamedTuple):
    """Vectors of the words as context and as target, word biases, the same for groups, weights of the context places."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    group_target: np.ndarray
    group_bias: np.ndarray
    place: np.ndarray


def _log_shares(predicted: np.ndarray, target: np.ndarray, bias: np.ndarray, picked: np.ndarray, most_rows: int = 512) -> np.ndarray:
    """Natural logarithm of each picked target's probability, normalised over all given targets."""
    logs = np.empty(len(picked), np.float32)
    ones = np.ones(len(target), np.float32)
    for k in range(0, len(picked), most_rows):
        scores = predicted[k:k + most_rows] @ target.T
        scores += bias
        own = scores[np.arange(len(scores)), picked[k:k + most_rows]]
        with np.errstate(over="ignore", divide="ignore"):
            totals = np.log(np.exp(scores, out=scores) @ ones)
        # Scores are rarely too large or too small for their powers; only then are they taken relative to the largest.
        far = np.flatnonzero(~np.isfinite(totals))
        if len(far):
            scores = predicted[k + far] @ target.T + bias
            largest = scores.max(axis=1)
            totals[far] = largest + np.log(np.exp(scores - largest[:, None]).sum(axis=1))
        logs[k:k + most_rows] = own - totals
    return logs


class Network:
    """Parameters, and the groups of consecutive words: ``starts`` has the first word of each and the end."""

    def __init__(self, values: Parameters, starts: np.ndarray) -> None:
        self.values, self.starts, self.sizes = values, starts, np.diff(starts)
        self.group = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def predict(self, before: np.ndarray) -> np.ndarray:
        """The vectors that contexts, given as rows of words, predict for the next word."""
        return sum(self.values.context.take(column, axis=0) * place for place, column in zip(self.values.place, before.T))

    def log_probabilities(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Natural logarithm of each next word's probability: its group's, and its own within the group."""
        net, predicted, groups = self.values, self.predict(before), self.group[after]
        logs = _log_shares(predicted, net.group_target, net.group_bias, groups)
        order = np.argsort(groups, kind="stable")
        bounds = np.searchsorted(groups[order], np.arange(len(self.starts)))
        predicted, after = predicted.take(order, axis=0), after[order]
        for k in np.flatnonzero((np.diff(bounds) > 0) & (self.sizes > 1)):
            rows, words = slice(bounds[k], bounds[k + 1]), slice(self.starts[k], self.starts[k + 1])
            logs[order[rows]] += _log_shares(predicted[rows], net.target[words], net.bias[words], after[rows] - self.starts[k])
        return logs


def group_starts(shares: np.ndarray) -> np.ndarray:
    """First word of each group and the end: about as many groups as the root of the word count, small where words are frequent."""
    mass = np.cumsum(np.sqrt(shares))
    groups = np.floor(mass / mass[-1] * np.sqrt(len(shares)) * (1 - 1e-9))
    return np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(shares)]])


def new_network(shares: np.ndarray, places: int, size: int, seed: int) -> Network:
    """A network that starts as the distribution ``shares``; one more context word stands before a text."""
    random = np.random.default_rng(seed)
    vectors = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    starts = group_starts(shares)
    groups = np.add.reduceat(shares, starts[:-1])
    return Network(Parameters(vectors(len(shares) + 1, size), vectors(len(shares), size), np.log(shares).astype(np.float32),
                              vectors(len(groups), size), np.log(groups).astype(np.float32), np.ones((places, size), np.float32) / places), starts)


def _descend(at: np.ndarray, rate: float, *moves: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
    """Move the rows ``at`` of each (value, square, steps) against the sums of their steps, each number at its own adaptive rate."""
    order = np.argsort(at)
    at = at.take(order)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    rows = at.take(first)
    for value, square, steps in moves:
        steps = steps.take(order, axis=0)
        # Numbers are added in pairs where they can be, as complex ones, which takes half the time.
        paired = steps.ndim == 2 and steps.shape[1] % 2 == 0
        step = np.add.reduceat(steps.view(np.complex64) if paired else steps, first, axis=0).view(np.float32)
        squares = square.take(rows, axis=0)
        squares += step * step
        square[rows] = squares
        squares += np.float32(1e-8)
        step /= np.sqrt(squares, out=squares)
        step *= np.float32(rate)
        value[rows] = value.take(rows, axis=0) - step


def _contrast(target: np.ndarray, bias: np.ndarray, predicted: np.ndarray, after: np.ndarray, noise: np.ndarray,
              expected: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Steps that tell the true targets from noise which all rows share: for ``predicted``, then rows, vectors and biases.

    ``expected`` has the logarithm of how often each target is expected among the noise.
    """
    noise, times = np.unique(noise, return_counts=True)
    right, wrong = target.take(after, axis=0), target.take(noise, axis=0)
    true = 1 / (1 + np.exp(expected.take(after) - bias.take(after) - np.einsum("td,td->t", predicted, right))) - 1
    # The odds of every row and noise target, times how often it was drawn, are the largest array here, so they are worked out in place.
    false = predicted @ -wrong.T
    false += expected[noise] - bias[noise]
    np.exp(false, out=false)
    false += 1
    np.divide(times.astype(np.float32), false, out=false)
    pull = false @ wrong
    pull += true[:, None] * right
    steps = np.concatenate([true[:, None] * predicted, false.T @ predicted])
    return pull, np.concatenate([after, noise]), steps, np.concatenate([true, np.ones(len(after), np.float32) @ false])


def train_step(network: Network, squares: Parameters, before: np.ndarray, after: np.ndarray, noise: np.ndarray, expected: np.ndarray,
               group_expected: np.ndarray, rate: float) -> None:
    """One step of noise-contrastive estimation for words and for their groups, with the same noise words for the whole batch.

    Words are told from noise of all groups, which also gives their shares within a group.
    """
    net, count = network.values, np.float32(len(after))
    contexts = [net.context.take(column, axis=0) for column in before.T]
    predicted = sum(context * place for context, place in zip(contexts, net.place))
    pull, at, steps, biases = _contrast(net.target, net.bias, predicted, after, noise, expected)
    group_pull, group_at, group_steps, group_biases = _contrast(
        net.group_target, net.group_bias, predicted, network.group.take(after), network.group.take(noise), group_expected)
    pull += group_pull
    pull /= count
    place_steps = np.stack([np.einsum("td,td->d", pull, context) for context in contexts])
    context_steps = np.concatenate([pull * place for place in net.place])
    _descend(before.T.ravel(), rate, (net.context, squares.context, context_steps))
    _descend(at, rate, (net.target, squares.target, steps / count), (net.bias, squares.bias, biases / count))
    _descend(group_at, rate, (net.group_target, squares.group_target, group_steps / count),
             (net.group_bias, squares.group_bias, group_biases / count))
    _descend(np.arange(len(net.place)), rate, (net.place, squares.place, place_steps))


def in_context(texts: list[np.ndarray], places: int, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """(classes before, class) for every token; ``outside`` fills the places before a text."""
    filler = np.full(places, outside)
    joined = np.concatenate([part for text in texts for part in (filler, text)])
    at = np.flatnonzero(joined != outside)
    return np.stack([joined[at - k] for k in range(1, places + 1)], axis=1), joined[at]


class Vocabulary:
    """Numbers of the frequent words, from the most frequent on, and after them one number per ending for all other words."""

    def __init__(self, frequent: list[tuple[bytes, int]]) -> None:
        self.index = {word: k for k, (word, _) in enumerate(frequent)}
        self.counts = np.array([n for _, n in frequent], float)
        self.own = len(frequent)
        self.size = self.own + ENDING_CLASSES

    def encode(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The number of every token, and the words that are not frequent."""
        words = [*text.lower().split(), END]
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(at < 0)
        others = [words[k] for k in rare]
        at[rare] = [self.own + ending_class(w) for w in others]
        return at, others


def as_words(stored_words: pa.BinaryScalar) -> np.ndarray:
    """The word numbers of a text from their stored form."""
    return np.frombuffer(stored_words.as_buffer(), "<u4").astype(np.int64)


def ending_class(word: bytes) -> int:
    """Class of a word by its last two bytes."""
    return zlib.crc32(word[-2:]) % ENDING_CLASSES


def count_words(docs: DataFrame, text_col: str, most_held: int = 500_000) -> DataFrame:
    """(word, n) over all texts, lower-cased in A-Z, with one empty word for the end of each."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(text.as_py().lower().split())
                held[END] += 1
                if len(held) > most_held:
                    yield from to_batches(held.items(), schema, max_rows=50_000)
                    held.clear()
        yield from to_batches(held.items(), schema, max_rows=50_000)

    return docs.select(text_bytes(text_col)).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def as_rows(values: Parameters) -> np.ndarray:
    """All parameters as one matrix: a row for each word's two vectors, then rows that hold all other numbers."""
    width = 2 * values.context.shape[1]
    others = np.concatenate([v.ravel() for v in (values.bias, values.group_target, values.group_bias, values.place)])
    rows = np.zeros((len(values.context) + -(-len(others) // width), width), np.float32)
    rows[:len(values.context), :width // 2] = values.context
    rows[:len(values.target), width // 2:] = values.target
    rows[len(values.context):].ravel()[:len(others)] = others
    return rows


def from_rows(rows: np.ndarray, like: Parameters) -> Parameters:
    """The parameters that ``as_rows`` has put into ``rows``, in the shapes of ``like``."""
    words, size = like.context.shape
    shapes = [v.shape for v in (like.bias, like.group_target, like.group_bias, like.place)]
    parts = np.split(rows[words:].ravel(), np.cumsum([np.prod(shape) for shape in shapes]))
    return Parameters(rows[:words, :size].copy(), rows[:len(like.target), size:].copy(), *(part.reshape(shape) for part, shape in zip(parts, shapes)))


def train(texts: DataFrame, shares: np.ndarray, places: int, size: int, seed: int, rounds: int, batch: int = 1024,
          noise: int = 128, rate: float = 0.1, slice_rows: int = 256) -> Network:
    """Train on all texts, given as the column ``words``; ``shares`` has how often each word number occurs.

    In every round each task starts from the last round's parameters. A word's vectors then change by the mean over
    the tasks that saw the word, weighted by how often they did, so what is learned about it does not fade as
    tasks are added; everything else changes by the mean over all tasks. Tasks send only the vectors of words that they
    saw, in slices, so no task holds more than some slices of the parameters of all.
    """
    network = new_network(shares, places, size, seed)
    expected = np.log(noise * shares).astype(np.float32)
    group_expected = np.log(noise * np.add.reduceat(shares, network.starts[:-1])).astype(np.float32)
    width = 2 * size

    def sliced(rows: np.ndarray, weights: np.ndarray, changes: np.ndarray, number: str) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(np.diff(rows // slice_rows, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield pa.RecordBatch.from_pydict({
                "slice": [int(rows[start]) // slice_rows], "rows": [rows[start:end].astype("<u4").tobytes()],
                "weights": [weights[start:end].astype("<f8").tobytes()], "changes": [changes[start:end].astype(number).tobytes()]})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random = Network(Parameters(*(v.copy() for v in network.values)), network.starts), np.random.default_rng(seed)
        squares, reached = Parameters(*map(np.zeros_like, own.values)), np.cumsum(shares)
        seen = np.zeros(len(shares))
        for part in batches:
            for at in range(0, part.num_rows, 64):
                before, after = in_context([as_words(text) for text in part.column(0)[at:at + 64]], places, len(shares))
                order = random.permutation(len(after))
                for k in range(0, len(order), batch):
                    rows = order[k:k + batch]
                    drawn = np.searchsorted(reached[:-1], random.random(noise), "right")
                    train_step(own, squares, before[rows], after[rows], drawn, expected, group_expected, rate)
                seen += np.bincount(after, minlength=len(shares))
        if seen.any():
            changes = as_rows(own.values) - as_rows(network.values)
            weights = np.concatenate([seen, np.full(len(changes) - len(seen), seen.sum())])
            rows = np.flatnonzero(weights)
            yield from sliced(rows, weights[rows], changes[rows], "<f2")

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for part in batches:
            for k, rows, weights, changes in zip(*(column.to_pylist() for column in part.columns)):
                weight, total = totals.setdefault(k, (np.zeros(slice_rows), np.zeros((slice_rows, width))))
                at, weights = np.frombuffer(rows, "<u4") % slice_rows, np.frombuffer(weights, "<f8")
                weight[at] += weights
                total[at] += weights[:, None] * np.frombuffer(changes, "<f2").reshape(-1, width)
        for k, (weight, total) in totals.items():
            at = np.flatnonzero(weight)
            yield from sliced(at + k * slice_rows, weight[at], total[at] / weight[at, None], "<f4")

    schema = "slice long, rows binary, weights binary, changes binary"
    for _ in range(rounds):
        learned = texts.select("words").mapInArrow(learn, schema)
        values = as_rows(network.values)
        for mean in learned.repartition("slice").mapInArrow(average, schema).collect():
            values[np.frombuffer(mean.rows, "<u4")] += np.frombuffer(mean.changes, "<f4").reshape(-1, width)
        network = Network(from_rows(values, network.values), network.starts)
    return network


def text_logs(network: Network, texts: pa.Array, places: int, most_tokens: int = 1 << 16) -> list[float]:
    """Log10 probability of each text, given as stored word numbers; short texts go through the network together."""
    logs: list[float] = []
    held: list[np.ndarray] = []

    def score() -> None:
        before, after = in_context(held, places, len(network.group))
        tokens = np.concatenate([network.log_probabilities(before[k:k + most_tokens], after[k:k + most_tokens])
                                 for k in range(0, len(after), most_tokens)])
        logs.extend((np.bincount(np.repeat(np.arange(len(held)), [len(t) for t in held]), tokens) / np.log(10)).tolist())
        held.clear()

    for text in texts:
        held.append(as_words(text))
        if sum(map(len, held)) >= most_tokens:
            score()
    if held:
        score()
    return logs


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = 100_000,
                places: int = 3, size: int = 24, rounds: int = 2, seed: int = 3) -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``held_out`` is false.

    Columns: the id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram), score (the network's). A null text is an empty one.
    ``frequent_words`` bounds how many words have vectors of their own, which every task holds; the counts of all
    other words are joined. Without training rows every token is equally unknown and the scores are 0.
    """
    training = docs.where(~held_out)
    counts = stored(count_words(training, text_col), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = [(bytes(w), n) for w, n in counts.orderBy(F.desc("n"), "word").limit(frequent_words).collect()]
    vocabulary = Vocabulary(frequent)
    # Tokens and distinct words of each ending, without the frequent words.
    ending = F.crc32(F.substring("word", -2, 2)) % ENDING_CLASSES
    totals, kinds = np.zeros(ENDING_CLASSES), np.zeros(ENDING_CLASSES)
    for k, n, words in counts.groupBy(ending).agg(F.sum("n"), F.count(F.lit(1))).collect():
        totals[k], kinds[k] = n, words
    for word, n in frequent:
        totals[ending_class(word)] -= n
        kinds[ending_class(word)] -= 1
    shares = np.concatenate([vocabulary.counts, totals]) + 1
    shares /= shares.sum()
    log_counts = np.log10(vocabulary.counts + 1)
    ending_logs = np.log10(totals + kinds + 1)

    id_type = docs.schema[id_col].dataType
    word_count = pa.struct([("word", pa.binary()), ("times", pa.int64())])
    schema = pa.schema([("id", to_arrow_type(id_type)), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("known", pa.int64()),
                        ("log_counts", pa.float64()), ("log_words", pa.float64()), ("words", pa.binary()), ("others", pa.list_(word_count))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in batches:
                for key, held, text in zip(*part.columns):
                    at, others = vocabulary.encode(text.as_py())
                    found, shared = at[at < vocabulary.own], at[at >= vocabulary.own] - vocabulary.own
                    yield (key.as_py(), held.as_py(), len(at), len(found), float(log_counts[found].sum()), -float(ending_logs[shared].sum()),
                           at.astype("<u4").tobytes(), [{"word": w, "times": n} for w, n in Counter(others).items()])

        yield from to_batches(rows(), schema, max_rows=512)

    encoded = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), text_bytes(text_col)).mapInArrow(encode, (
        f"id {id_type.simpleString()}, held_out boolean, n_tokens long, known long, log_counts double, log_words double, "
        "words binary, others array<struct<word:binary,times:long>>"))
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    network = train(encoded.where("not held_out"), shares, places, size, seed, rounds if tokens else 0)

    @F.arrow_udf("double")
    def log_words(texts: pa.Array) -> pa.Array:
        return pa.array(text_logs(network, texts, places), pa.float64())

    rare = (encoded.select("row", F.inline("others")).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    scored = encoded.withColumn("log_text", F.col("log_words") + log_words("words")).drop("others", "words")
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("log_text") + rare_logs if tokens else F.lit(0.0)).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a seventh of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2)
