"""Score texts with a hashed maximum-entropy language model.

The chance of a word is the chance of its class after the words before it,
times the chance of its slot within the class, times the share of the word
in its slot. Classes are the most frequent word endings; slots are dealt by
the word's hash, so that a frequent word mostly has a slot to itself. Two
softmaxes, over classes and over slots, weigh the previous word, the word
before that (a skip feature) and, for classes, the pair of their classes. Each
feature is hashed into a table whose rows grow with the vocabulary.

Word counts cover all training texts. The most frequent words travel to the
tasks as a table of bounded size, and only the rare rest of each text is
joined with the full counts. The weights are learned in a few shared steps:
all tasks count what the texts have and what the model would draw in the same
places, each over its own texts, and one common update follows. So scores hardly depend on how
the texts are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.llm.language import held_out
from harvestpanel.sources.storage import cut_lineage

CLASSES = 64  # the most frequent endings, one class for all others, one for the end of a text
SLOTS = CLASSES  # of each class
FEATURES = (3, 2)  # tables of hashed rows for classes and for slots
MOST_ROWS = 1 << 15  # of each table: bounds the model to 42 MB
FREQUENT_WORDS = 200_000
STEPS = 3  # shared updates, each from its own share of the texts
TOKENS_PER_TASK = 50_000_000  # a training task sends one table, however many texts it reads
DRAWS = 2  # of the model, for each token of the training texts
_AT_ONCE = 2048
_PART = 128  # rows of a table that are added up together
_STEP = 1.5
_SMOOTHING = 2  # tokens added to both counts of a weight
#: No weight is larger, so that exponentials of the sums need no shift to stay within range.
_MOST_WEIGHT = 20
#: A product with this matrix gives running sums in half the time of ``cumsum``.
_RUNNING_SUM = np.triu(np.ones((CLASSES, CLASSES), np.float32))

#: Hash and ending of the token that ends each text.
_END, _END_ENDING = 1, -1
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and its ending: the last three bytes as a number."""
    data, bounds = T.raw_bytes(words)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.diff(bounds)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _FACTOR), dtype=np.uint64)
    hashes = np.add.reduceat(_LETTER[data] * powers[place], bounds[:-1])
    hashes ^= hashes >> np.uint64(29)
    padded = np.concatenate((np.zeros(3, np.int64), data))
    ending = np.zeros(len(words), np.int64)
    for back in range(3):
        ending |= np.where(sizes > back, padded[bounds[1:] + 2 - back], 0) << (8 * back)
    return (hashes * _FACTOR).view(np.int64), ending


class Tokens(NamedTuple):
    """The tokens of some texts: ``words[codes[bounds[i]:bounds[i + 1]]]`` are the hashes of text ``i``.

    Each text ends with its end token, the last of ``words``. What depends on
    a word alone is worked out once for each of ``words``.
    """

    words: np.ndarray
    endings: np.ndarray  # of words
    codes: np.ndarray
    bounds: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    words = T.split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, endings = word_hashes(words.vocabulary)
    bounds = words.bounds + np.arange(len(words.bounds))
    inside = np.ones(bounds[-1], bool)
    inside[bounds[1:] - 1] = False
    codes = np.full(len(inside), len(hashes))
    codes[inside] = words.codes
    return Tokens(np.append(hashes, _END), np.append(endings, _END_ENDING), codes, bounds)


class Model(NamedTuple):
    total: int
    distinct: int
    endings: np.ndarray  # sorted; the class of an ending is its place here + 1
    sizes: np.ndarray  # (CLASSES, SLOTS): tokens and different words of each slot, and one more
    rows: int  # of each feature's table, a power of two
    weights: np.ndarray  # (sum(FEATURES) * rows, CLASSES), on top of the frequencies in sizes


def _classes(model: Model, endings: np.ndarray) -> np.ndarray:
    if not len(model.endings):
        return np.zeros(len(endings), np.int64)
    at = np.minimum(np.searchsorted(model.endings, endings), len(model.endings) - 1)
    return np.where(model.endings[at] == endings, at + 1, 0)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> 50 & SLOTS - 1


def _features(model: Model, t: Tokens, classes: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token; before a text stand two end tokens."""
    starts, hashes = t.bounds[:-1], t.words[t.codes]
    one, two = np.roll(hashes, 1), np.roll(hashes, 2)
    one[starts] = two[starts] = _END
    two[starts[np.diff(t.bounds) > 1] + 1] = _END
    end = _classes(model, np.array([_END_ENDING]))[0]
    c1, c2 = np.roll(classes, 1), np.roll(classes, 2)
    c1[starts] = c2[starts] = end
    c2[starts[np.diff(t.bounds) > 1] + 1] = end
    keys = one, two, c2 * CLASSES + c1, one + classes + 1, two + classes + 1
    rows = np.empty((len(classes), len(keys)), np.int64)
    for k, key in enumerate(keys):
        mixed = (key.view(np.uint64) ^ key.view(np.uint64) >> np.uint64(31)) * _FACTOR >> np.uint64(40)
        rows[:, k] = mixed.astype(np.int64) % model.rows + k * model.rows
    return rows


class Guess(NamedTuple):
    """Odds of each class, or of each slot within the right class, for some tokens.

    Divided by their sum, odds are chances. The next guess overwrites them.
    """

    tokens: slice
    rows: np.ndarray
    truth: np.ndarray
    odds: np.ndarray


def _guesses(model: Model, t: Tokens) -> Iterator[Guess]:
    of_class = model.sizes.sum(1)
    prior = np.log(of_class / of_class.sum()).astype(np.float32)
    within = np.log(model.sizes / of_class[:, None]).astype(np.float32)
    classes, slots = _classes(model, t.endings)[t.codes], _slots(t.words)[t.codes]
    rows = _features(model, t, classes)
    memory = np.empty((2, _AT_ONCE, CLASSES), np.float32)
    for a in range(0, len(rows), _AT_ONCE):
        now = slice(a, a + _AT_ONCE)
        for_class, for_slot = np.split(rows[now], FEATURES[:1], 1)
        yield Guess(now, for_class, classes[now], _odds(model.weights, prior, for_class, memory))
        yield Guess(now, for_slot, slots[now], _odds(model.weights, within[classes[now]], for_slot, memory))


def _odds(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray, memory: np.ndarray) -> np.ndarray:
    """The odds, in the first half of ``memory``: new arrays of this size would cost more than the sums."""
    out, more = memory[:, : len(rows)]
    weights.take(rows[:, 0], 0, out, "clip")
    for k in range(1, rows.shape[1]):
        out += weights.take(rows[:, k], 0, more, "clip")
    out += prior
    return np.exp(out, out)


def _draw(odds: np.ndarray, points: np.ndarray, memory: np.ndarray) -> list[np.ndarray]:
    """For each column of ``points`` (0 to 1), the place in every row of ``odds`` where their running sum gets there."""
    below = np.matmul(odds, _RUNNING_SUM, out=memory[: len(odds)])
    reach = points * below[:, -1:]
    below[:, -1] = np.inf
    return [(below >= reach[:, n : n + 1]).argmax(1) for n in range(points.shape[1])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.pieces(batches, max_bytes=2 << 20):
        t = tokens(batch.column("text"))
        n = np.bincount(t.codes, minlength=len(t.words))
        yield pa.RecordBatch.from_arrays([pa.array(t.words), pa.array(t.endings), pa.array(n)], ["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``ending`` and the number ``n`` of each token in ``text``."""
    counted = texts.select("text").mapInArrow(_count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _frame(counts: DataFrame) -> Model:
    """Classes, slots and totals; all weights are still zero."""
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    total, distinct = by_ending.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    top = by_ending.orderBy(F.desc(F.col("ending") == _END_ENDING), F.desc("n"), "ending").limit(CLASSES - 1)
    endings = sorted(r.ending for r in top.collect())
    sizes = np.ones((CLASSES, SLOTS))
    if endings:
        place = F.array_position(F.array(*map(F.lit, endings)), F.col("ending")).alias("class")
        slot = F.shiftright("word", 50).bitwiseAND(SLOTS - 1).alias("slot")
        for r in counts.groupBy(place, slot).agg(F.sum(F.col("n") + 1).alias("size")).collect():
            sizes[r["class"], r.slot] += r.size
    rows = min(MOST_ROWS, 1 << int(16 * (distinct + 1) ** 0.5).bit_length())
    weights = np.zeros((sum(FEATURES) * rows, CLASSES), np.float32)
    return Model(total, distinct, np.array(endings, np.int64), sizes, rows, weights)


def _compare(shared):
    """Count what the texts have and what the model draws, for each row of the weights.

    On average the draws are what the model expects, and counting them takes
    far less time than adding up all chances.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        counts = np.zeros((2, *model.weights.shape), np.float32)
        seen, drawn = counts.reshape(2, -1)
        random = np.random.default_rng(0)
        memory = np.empty((_AT_ONCE, CLASSES), np.float32)
        # Adding an array takes a fifth of the time that adding a single number does.
        one, part_of_one = np.ones(_AT_ONCE, np.float32), np.full(_AT_ONCE, 1 / DRAWS, np.float32)
        for batch in T.pieces(batches, max_bytes=1 << 20):
            t = tokens(batch.column("text"))
            for guess in _guesses(model, t):
                n = len(guess.truth)
                points = (random.random((n, 1), np.float32) + np.arange(DRAWS, dtype=np.float32)) / DRAWS
                draws = _draw(guess.odds, points, memory)
                for rows in guess.rows.T * CLASSES:
                    np.add.at(seen, rows + guess.truth, one[:n])
                    for draw in draws:
                        np.add.at(drawn, rows + draw, part_of_one[:n])
        for row in range(0, len(model.weights), _PART):
            part = counts[:, row : row + _PART]
            if part[0].any():
                yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([part.tobytes()])], ["row", "part"])

    return run


def _update(rows: int):
    """Add up the counts of all tasks and turn them into changes of the weights.

    The logarithm keeps the step along the gradient (seen less drawn) in
    proportion to what was drawn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column("row").to_pylist(), batch.column("part")):
                sums[row] = sums.get(row, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        for row, counts in sums.items():
            seen, drawn = counts.reshape(2, -1) + _SMOOTHING
            step = _STEP / FEATURES[row >= FEATURES[0] * rows] * np.log(seen / drawn)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int32()), pa.array([step.astype(np.float16).tobytes()])], ["row", "part"]
            )

    return run


def train(texts: DataFrame, counts: DataFrame) -> Model:
    """Learn the model from all of ``text``, given its word counts."""
    model = _frame(counts)
    context = texts.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, model.total // TOKENS_PER_TASK)
    form = "row int, part binary"
    for step in range(STEPS if model.total else 0):
        shared = context.broadcast(model)  # bounded by MOST_ROWS
        share = texts.select("text").where(F.monotonically_increasing_id() % STEPS == step).coalesce(tasks)
        counted = share.mapInArrow(_compare(shared), form).repartition("row")
        for r in counted.mapInArrow(_update(model.rows), form).collect():  # at most the size of the model
            change = np.frombuffer(r.part, np.float16).reshape(-1, CLASSES)
            model.weights[r.row : r.row + len(change)] += change
        np.clip(model.weights, -_MOST_WEIGHT, _MOST_WEIGHT, out=model.weights)
        shared.destroy()
    return model


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words from some frequency on, chosen so that there are at most ``most`` of them.

    The frequency comes from a histogram of bounded size. Sorting for the top
    words instead would send as many from every partition to the driver.
    """
    step = F.floor(F.log2("n") * 16)
    rows = counts.groupBy(step.alias("step")).count().collect()
    least, words = float("inf"), 0
    for r in sorted(rows, reverse=True):
        words += r["count"]
        if words > most:
            break
        least = r.step
    return counts.where(step >= F.lit(least))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, logs = shared.value
        for batch in T.pieces(batches, max_bytes=1 << 20):
            t = tokens(batch.column("text"))
            gain = -np.log10(model.sizes[_classes(model, t.endings), _slots(t.words)])[t.codes]
            for guess in _guesses(model, t):
                chance = guess.odds[np.arange(len(guess.truth)), guess.truth] / guess.odds.sum(1)
                gain[guess.tokens] += np.log10(np.maximum(chance, 1e-30))
            at = np.minimum(np.searchsorted(words, t.words), max(len(words) - 1, 0))
            frequent = words[at] == t.words if len(words) else np.zeros(len(at), bool)
            known = frequent[t.codes]
            counted = np.where(frequent, logs[at] if len(words) else 0.0, 0.0)[t.codes]
            starts = t.bounds[:-1]
            rare = np.flatnonzero(~known)
            ends = np.searchsorted(rare, t.bounds)
            yield T.with_columns(
                batch,
                "text",
                n_tokens=pa.array(np.diff(t.bounds)),
                n_known=pa.array(np.add.reduceat(known, starts, dtype=np.int64)),
                counted=pa.array(np.add.reduceat(counted, starts)),
                gain=pa.array(np.add.reduceat(gain, starts)),
                rare=pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(t.words[t.codes[rare]])),
            )

    return run


def score_texts(docs: DataFrame, training: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score ``text`` of all documents with a model of the ``text`` of ``training``.

    Adds ``n_tokens`` (words and the end of the text), ``n_known`` (those that
    training has), ``train_tokens``, ``base_score`` (word frequencies alone)
    and ``score`` (the model), both as log10 of the text's probability. The
    text is left out. A null counts as an empty text: one end token. Without
    training texts every token has probability 1 in ``base_score``.
    """
    counts = cut_lineage(count_words(training))
    model = train(training, counts)
    top = _most_frequent(counts, frequent_words).select("word", "n").toPandas().sort_values("word")
    table = (model, top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy(np.float64) + 1))
    shared = docs.sparkSession.sparkContext.broadcast(table)  # bounded by the number of frequent words
    rows = docs.drop(*ADDED)
    rest = F.struct(F.lit(0).alias("_"), *[c for c in rows.columns if c != "text"]).alias("rest")
    slim = rows.select(rest, "text")
    scored = slim.mapInArrow(
        _score(shared),
        f"rest {slim.schema['rest'].dataType.simpleString()}, "
        "n_tokens long, n_known long, counted double, gain double, rare array<long>",
    )
    scored = cut_lineage(scored.withColumn("id", F.monotonically_increasing_id()))
    others = scored.select("id", F.explode("rare").alias("word")).join(counts, "word")
    others = others.groupBy("id").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    out = scored.drop("rare").join(others, "id", "left")
    found = F.col("counted") + F.coalesce("logs", F.lit(0.0))
    unit = float(np.log10(model.total + model.distinct + 1))
    return out.select(
        "rest.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (found - F.col("n_tokens") * unit).alias("base_score"),
        (found + F.col("gain")).alias("score"),
    ).drop("_")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = T.read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 7))
    return score_texts(docs, docs.where("not held_out"))
