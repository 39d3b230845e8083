"""Scores texts with a causal attention model over subwords and with word frequencies."""

from __future__ import annotations

import heapq
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import (
    PieceCache, hold_caches, load_tokenizer, run_encoder, stored, whole_text,
)

# Subwords between window starts. A window holds twice as many: the first half is context only.
STRIDE = 16
DIMENSIONS = 16
# Windows that lie next to each other in a run, so that what they share is worked out once.
RUN = 8
# Runs that are scored at once, which bounds the memory of a task.
SCORED_RUNS = 64
# Windows of one step of the fit, and the least number of steps that a learner takes; few texts are
# therefore gone over many times.
BATCH, STEPS = 512, 500
# Rounds after which learners that work side by side are averaged. Each round has texts of its own.
ROUNDS = 8
# Texts that are divided into words at once.
SPLIT_TEXTS = 1024
# Texts whose windows are mixed before a learner goes through them.
MIXED_TEXTS = 256
# Tree nodes nearest to the root, whose turns are worked out for all subwords at once.
UPPER_NODES = 32
# Parts in which the learners' parameters are averaged, each by a task of its own.
PARAMETER_PARTS = 16
# The most frequent words are looked up inside tasks, all others through a join.
FREQUENT_WORDS = 200_000
HELD_WORDS = 400_000


@dataclass
class SubwordTree:
    """A binary tree over all subwords in which frequent ones lie near the root.

    A subword's chance is the product of the turns that lead to it, so the chances
    of all subwords add up to one without a pass over the whole vocabulary.
    The turns of subword ``i`` are ``nodes`` and ``turns`` (1 or -1) from
    ``first[i]`` on, ``depth[i]`` of them.
    """

    nodes: np.ndarray
    turns: np.ndarray
    first: np.ndarray
    depth: np.ndarray
    odds: np.ndarray  # each node's log odds of turn 1, by the subwords' counts
    branch: np.ndarray  # which row of ``upper`` leads towards each subword
    upper: np.ndarray  # turns (0: not passed) at the last nodes, which are nearest to the root
    lower: np.ndarray  # how many other nodes lead to each subword; its path begins with them

    def path(self, subwords: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes and turns of all ``subwords`` end to end, then each one's depth and start."""
        depth = self.depth[subwords]
        ends = np.cumsum(depth)
        at = np.arange(ends[-1]) + np.repeat(self.first[subwords] - ends + depth, depth)
        return np.take(self.nodes, at), np.take(self.turns, at), depth, ends - depth

    def lower_levels(self, subwords: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """An order of ``subwords`` by their lower nodes, most first, and the nodes and turns of each level.

        A level holds one node of every subword that has so many, which are the first in that order.
        """
        lower = np.take(self.lower, subwords)
        order = np.argsort(-lower.astype(np.int8), kind="stable")
        reaching = len(lower) - np.cumsum(np.bincount(lower))[:-1]
        at = np.take(self.first, np.take(subwords, order))
        levels = [at[:count] + level for level, count in enumerate(reaching)]
        return order, [(np.take(self.nodes, level), np.take(self.turns, level)) for level in levels]


def subword_tree(counts: np.ndarray) -> SubwordTree:
    """The Huffman tree of these counts; subwords without any still have a place."""
    size = len(counts)
    mass = np.append(counts + 0.1, np.zeros(size - 1))
    parent, turn = np.zeros(2 * size - 1, np.int64), np.ones(2 * size - 1, np.float32)
    heap = list(zip(mass[:size].tolist(), range(size)))
    heapq.heapify(heap)
    for node in range(size, 2 * size - 1):
        (one, left), (two, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        turn[right] = -1
        mass[node] = one + two
        heapq.heappush(heap, (one + two, node))

    root = 2 * size - 2
    owner = at = np.arange(size)
    steps = []
    while len(at):
        steps.append((owner, parent[at] - size, turn[at]))
        inside = parent[at] != root
        owner, at = owner[inside], parent[at][inside]
    owners, nodes, turns = map(np.concatenate, zip(*steps))
    order = np.argsort(owners, kind="stable")
    depth = np.bincount(owners, minlength=size)
    children = np.arange(root)
    left = children[turn[:root] > 0]
    share = np.zeros(size - 1)
    share[parent[left] - size] = mass[left]
    near = min(UPPER_NODES, size - 1)
    upper = np.zeros((size, near), np.int8)
    above = nodes >= size - 1 - near
    upper[owners[above], nodes[above] - (size - 1 - near)] = turns[above]
    ways, branch = np.unique(upper, axis=0, return_inverse=True)
    return SubwordTree(
        nodes[order], turns[order], np.cumsum(depth) - depth, depth, np.log(share / (mass[size:] - share)).astype(np.float32),
        branch.ravel(), ways.astype(np.float32), depth - np.count_nonzero(upper, axis=1),
    )


_DISTANCE = np.arange(STRIDE, 2 * STRIDE)[:, None] - np.arange(2 * STRIDE)


@dataclass
class AttentionModel:
    """One causal attention layer that predicts each subword from those before it."""

    tree: SubwordTree
    parameters: dict[str, np.ndarray]

    @property
    def padding(self) -> int:
        return len(self.tree.depth)

    def log_probabilities(self, subwords: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 P(subword | those before it) in texts of these ``sizes`` laid end to end.

        Every text closes with the end symbol, which therefore also stands before
        the first subword of the next.
        """
        before, targets = self._runs(subwords, sizes)
        found = []
        for first in range(0, len(targets), SCORED_RUNS):
            part = targets[first : first + SCORED_RUNS].ravel()
            real = np.flatnonzero(part != self.padding)
            hidden = self._attend(before[first : first + SCORED_RUNS])[0].reshape(-1, DIMENSIONS)
            found.append(self._surprise(np.take(hidden, real, axis=0), np.take(part, real)))
        return -np.concatenate(found) / np.float32(np.log(10))

    def _runs(self, subwords: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ``RUN`` windows: the subwords before each place, from one stride earlier on, and those at it."""
        blocks = -(-sizes // STRIDE) + 1
        # Each text starts on a block of its own, behind one of padding.
        shift = STRIDE * (np.cumsum(blocks) - blocks + 1) - (np.cumsum(sizes) - sizes)
        place = np.arange(len(subwords)) + np.repeat(shift, sizes)
        length = RUN * STRIDE
        before, targets = np.full((2, -(-(blocks.sum() - 1) // RUN) * length + STRIDE), self.padding, dtype=np.int32)
        before[place], targets[place] = np.roll(subwords, 1), subwords
        return sliding_window_view(before, length + STRIDE)[::length], targets[STRIDE:].reshape(-1, length)

    def _surprise(self, hidden: np.ndarray, subwords: np.ndarray) -> np.ndarray:
        """-ln P(subword) for each row of ``hidden``."""
        turns, logits = self._upper_turns(hidden, subwords)
        logits *= -turns
        found = np.einsum("ij,ij->i", _softplus(logits), np.abs(turns, out=turns))
        order, levels = self.tree.lower_levels(subwords)
        if levels:
            hidden = np.take(hidden, order[: len(levels[0][0])], axis=0)
            deep = np.zeros(len(hidden), hidden.dtype)
            for nodes, turns in levels:
                deep[: len(nodes)] += _softplus(-turns * self._logits(hidden[: len(nodes)], nodes))
            found[order[: len(deep)]] += deep
        return found

    def _upper_turns(self, hidden: np.ndarray, subwords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p, near = self.parameters, self.tree.upper.shape[1]
        logits = hidden @ p["node"][-near:].T
        logits += p["odds"][-near:]
        return np.take(self.tree.upper, np.take(self.tree.branch, subwords), axis=0), logits

    def _logits(self, hidden: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        p = self.parameters
        return np.einsum("ij,ij->i", hidden, np.take(p["node"], nodes, axis=0)) + np.take(p["odds"], nodes)

    def _attend(self, runs: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the model makes of each run behind its first stride, and the steps to it.

        A place sees those before it in its own stride and the whole stride before.
        """
        p = self.parameters
        x = np.take(p["embed"], runs, axis=0)
        query, key, value = ((x.reshape(-1, DIMENSIONS) @ p[name]).reshape(x.shape) for name in ("query", "key", "value"))
        weights = _strides(query)[:, 1:] @ _pairs(key, turned=True)
        weights += np.where(_DISTANCE >= 0, p["near"][np.maximum(_DISTANCE, 0)], np.float32(-1e9))
        np.exp(np.minimum(weights, np.float32(60), out=weights), out=weights)
        # A text starts behind a whole stride of padding.
        weights[(*np.nonzero(runs[:, :-STRIDE:STRIDE] == self.padding), slice(None), slice(STRIDE))] = 0
        weights /= (weights.reshape(-1, 2 * STRIDE) @ np.ones(2 * STRIDE, weights.dtype)).reshape(*weights.shape[:3], 1)
        seen = weights @ _pairs(value)
        return _strides(x)[:, 1:] + seen, x, query, key, value, weights, seen

    def _gradients(self, runs: np.ndarray, targets: np.ndarray) -> dict[str, tuple]:
        """Each parameter's rows in use and their gradients."""
        p = self.parameters
        hidden, x, query, key, value, weights, seen = self._attend(runs)
        targets = targets.ravel()
        real = targets != self.padding
        places = np.flatnonzero(real)
        found, to_nodes = self._turn_gradients(np.take(hidden.reshape(-1, DIMENSIONS), places, axis=0), np.take(targets, places))
        # Places without a subword take the row of zeros at the end.
        found = np.vstack([found, np.zeros((1, DIMENSIONS), found.dtype)])
        to_hidden = np.take(found, np.where(real, np.cumsum(real) - 1, len(places)), axis=0).reshape(hidden.shape)

        to_scores = to_hidden @ _pairs(value, turned=True)
        to_scores -= np.einsum("nwij,nwij->nwi", to_hidden, seen)[..., None]
        to_scores *= weights
        to_query = np.zeros_like(x)
        _strides(to_query)[:, 1:] = to_scores @ _pairs(key)
        to_key = _unpaired(to_scores.swapaxes(2, 3) @ _strides(query)[:, 1:])
        to_value = _unpaired(weights.swapaxes(2, 3) @ to_hidden)
        to_x, flat, gradients = np.zeros_like(x), x.reshape(-1, DIMENSIONS), {}
        _strides(to_x)[:, 1:] = to_hidden
        to_x = to_x.reshape(flat.shape)
        for name, change in (("query", to_query), ("key", to_key), ("value", to_value)):
            change = change.reshape(flat.shape)
            to_x += change @ p[name].T
            gradients[name] = slice(None), flat.T @ change
        flat = to_scores.reshape(-1, _DISTANCE.size)
        near = np.bincount(np.maximum(_DISTANCE, 0).ravel(), np.ones(len(flat), flat.dtype) @ flat, 2 * STRIDE)
        return {"embed": _sum_rows(runs.ravel(), to_x.T), "near": (slice(None), near), **gradients, **to_nodes}

    def _turn_gradients(self, hidden: np.ndarray, subwords: np.ndarray) -> tuple[np.ndarray, dict[str, tuple]]:
        """Gradients of the mean surprise, for ``hidden`` and for the nodes in use."""
        p, near = self.parameters, self.tree.upper.shape[1]
        error = _turn_errors(*self._upper_turns(hidden, subwords), len(subwords))
        to_hidden = error @ p["node"][-near:]
        used, to_node = np.arange(len(p["node"]) - near, len(p["node"])), error.T @ hidden
        to_odds = np.ones(len(error), error.dtype) @ error
        order, levels = self.tree.lower_levels(subwords)
        if levels:
            hidden = np.take(hidden, order, axis=0)
            columns = np.vstack([hidden.T, np.ones(len(hidden), hidden.dtype)])
            deep = np.zeros_like(hidden)
            nodes = np.concatenate([nodes for nodes, _ in levels])
            parts = np.empty((DIMENSIONS + 1, len(nodes)), hidden.dtype)
            first = 0
            for level, turns in levels:
                count = len(level)
                rows = np.take(p["node"], level, axis=0)
                logits = np.einsum("ij,ij->i", hidden[:count], rows)
                logits += np.take(p["odds"], level)
                error = _turn_errors(turns, logits, len(subwords))
                np.multiply(columns[:, :count], error, out=parts[:, first : first + count])
                rows *= error[:, None]
                deep[:count] += rows
                first += count
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            to_hidden += np.take(deep, place, axis=0)
            rows, sums = _sum_rows(nodes, parts)
            used, to_node, to_odds = np.append(rows, used), np.vstack([sums[:, :-1], to_node]), np.append(sums[:, -1], to_odds)
        return to_hidden, {"node": (used, to_node), "odds": (used, to_odds)}

    def flat(self) -> np.ndarray:
        """All parameters end to end."""
        return np.concatenate([p.ravel() for p in self.parameters.values()])

    def move(self, change: np.ndarray) -> None:
        """Add ``change``, which is laid out as in ``flat``."""
        ends = np.cumsum([p.size for p in self.parameters.values()])
        for p, part in zip(self.parameters.values(), np.split(change, ends[:-1])):
            p += part.reshape(p.shape)

    def fit(self, groups: Iterable[tuple[np.ndarray, np.ndarray]], steps: int, begin: float = 0, end: float = 1) -> int:
        """Adam over every window of these groups of texts; returns how many subwords they hold.

        A group is the subwords of its texts end to end and the texts' sizes. The
        learning rate falls as the whole fit goes from ``begin`` to ``end``, in about ``steps`` steps.
        """
        random = np.random.default_rng(11)
        moments = {name: [np.zeros_like(p), np.zeros_like(p)] for name, p in self.parameters.items()}
        step = learnt = 0
        for subwords, sizes in groups:
            learnt += len(subwords)
            before, targets = self._runs(subwords, sizes)
            for part in np.array_split(random.permutation(len(targets)), -(-len(targets) * RUN // BATCH)):
                rate = 0.02 * (1 - begin - (end - begin) * min(step / steps, 1)) + 0.0005
                step += 1
                for name, (rows, gradient) in self._gradients(before[part], targets[part]).items():
                    first, second = (moment[rows] for moment in moments[name])
                    first += 0.1 * (gradient - first)
                    second += 0.01 * (gradient * gradient - second)
                    moments[name][0][rows], moments[name][1][rows] = first, second
                    self.parameters[name][rows] -= (
                        rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + np.float32(1e-8))
                    )
        return learnt


def _softplus(values: np.ndarray) -> np.ndarray:
    """ln(1 + e^values), worked out in place."""
    np.exp(np.minimum(values, np.float32(80), out=values), out=values)
    values += 1
    return np.log(values, out=values)


def _turn_errors(turns: np.ndarray, logits: np.ndarray, count: int) -> np.ndarray:
    """The gradient of the mean surprise of ``count`` subwords by these ``logits``, which are overwritten."""
    logits *= turns
    np.exp(np.minimum(logits, np.float32(80), out=logits), out=logits)
    logits += 1
    logits *= -count
    return np.divide(turns, logits, out=logits)


def _strides(values: np.ndarray) -> np.ndarray:
    """Runs of vectors, divided into strides."""
    return values.reshape(len(values), -1, STRIDE, DIMENSIONS)


def _pairs(values: np.ndarray, turned: bool = False) -> np.ndarray:
    """Each stride of the runs with the one before; with ``turned``, a column for each place."""
    if turned:
        return sliding_window_view(np.ascontiguousarray(values.swapaxes(1, 2)), 2 * STRIDE, axis=2)[:, :, ::STRIDE].swapaxes(1, 2)
    return sliding_window_view(values, 2 * STRIDE, axis=1)[:, ::STRIDE].swapaxes(2, 3)


def _unpaired(pairs: np.ndarray) -> np.ndarray:
    """The sums over both pairs that hold a place, for each place of the runs."""
    pairs = pairs.reshape(*pairs.shape[:2], 2, -1)
    sums = np.zeros((len(pairs), pairs.shape[1] + 1, pairs.shape[3]), pairs.dtype)
    sums[:, 1:] = pairs[:, :, 1]
    sums[:, :-1] += pairs[:, :, 0]
    return sums


def _sum_rows(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sums of their values, which ``columns`` holds one column after another."""
    used = np.flatnonzero(np.bincount(rows))
    position = np.zeros(used[-1] + 1, np.int64)
    position[used] = np.arange(len(used))
    position = np.take(position, rows)
    return used, np.array([np.bincount(position, column, len(used)) for column in columns], columns.dtype).T


def new_model(counts: np.ndarray, seed: int = 3) -> AttentionModel:
    """An unfitted model that gives each subword its share of ``counts`` in any context."""
    random = np.random.default_rng(seed)

    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    tree = subword_tree(counts)
    return AttentionModel(tree, {
        "embed": drawn(len(counts) + 1, DIMENSIONS), "query": drawn(DIMENSIONS, DIMENSIONS), "key": drawn(DIMENSIONS, DIMENSIONS),
        "value": drawn(DIMENSIONS, DIMENSIONS), "near": np.zeros(2 * STRIDE, np.float32),
        "node": np.zeros((len(counts) - 1, DIMENSIONS), np.float32), "odds": tree.odds.copy(),
    })


def _word_encoder(path: str):
    tokenizer = load_tokenizer(path)
    run = run_encoder(tokenizer)

    def encode(word: str) -> list[int]:
        if word.isalpha():
            return run(word.lower())
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode


def _subword_cache(path: str) -> PieceCache:
    """Each word's subwords as the bytes of 32-bit numbers, which join quickly."""
    encode = _word_encoder(path)
    return PieceCache(lambda word, _: array("i", encode(word)).tobytes(), limit=600_000)


_CACHES: dict[str, PieceCache] = {}


def _lower_words(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """A few rows at a time with the lower-case words of their texts end to end and each text's number of words."""
    for first in range(0, batch.num_rows, SPLIT_TEXTS):
        part = batch.slice(first, SPLIT_TEXTS)
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(part.column("text"), "")))
        words, counts = split.flatten(), pc.list_value_length(split).to_numpy()
        # White space at either end of a text leaves an empty string there.
        filled = pc.greater(pc.binary_length(words), 0)
        texts = np.repeat(np.arange(len(counts)), counts)[filled.to_numpy(zero_copy_only=False)]
        yield part, words.filter(filled), np.bincount(texts, minlength=len(counts))


def _code_words(
    words: pa.Array, counts: np.ndarray, end: int, cache: PieceCache, known: dict[str, int]
) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
    """Subwords of each text, how many of its words are ``known``, the sum of their log10(n + 1), and its other words.

    ``counts`` says how many of the ``words`` each text has. Every distinct word is looked up once.
    """
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    pieces = [*map(cache.__getitem__, distinct), np.int32(end).tobytes()]
    times = np.fromiter(map(known.get, distinct, repeat(0)), np.int64, len(distinct))
    codes, closing = encoded.indices.to_numpy(), np.cumsum(counts)
    texts = np.repeat(np.arange(len(counts)), counts)

    # The end symbol follows the last word of each text.
    coded = np.insert(codes.astype(np.int64), closing, len(distinct))
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    lengths = sizes[coded]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[coded] - ends + lengths, lengths)
    subwords = np.take(np.frombuffer(b"".join(pieces), np.int32), at)
    offsets = np.append(0, 4 * ends[closing + np.arange(len(counts))]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(subwords)]

    rare = times[codes] == 0
    pairs, repeats = np.unique(texts[rare] * (len(distinct) + 1) + codes[rare], return_counts=True)
    owners, others = np.divmod(pairs, len(distinct) + 1)
    starts = np.searchsorted(owners, np.arange(len(counts) + 1)).astype(np.int32)
    return (
        pa.Array.from_buffers(pa.binary(), len(counts), buffers), np.bincount(texts[~rare], minlength=len(counts)),
        np.bincount(texts, np.log10(times + 1.0)[codes], len(counts)),
        pa.MapArray.from_arrays(starts, encoded.dictionary.take(pa.array(others)), pa.array(repeats, pa.int64())),
    )


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts. Tasks add up their own words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def emit() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"]
            )
            held.clear()
            return out

        for batch in batches:
            for _, words, _ in _lower_words(batch):
                found = words.value_counts()
                for word, n in zip(found.field("values").to_numpy(zero_copy_only=False), found.field("counts").to_numpy().tolist()):
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield emit()
        yield emit()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _subword_counts(words: DataFrame, path: str, size: int) -> np.ndarray:
    """How often each subword occurs, from the words' counts; as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(path)
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for subword in encode(word):
                    total[subword] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["subword", "n"])

    counts = np.zeros(size)
    for row in words.mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).collect():
        counts[row.subword] = row.n
    return counts


def _frequent_words(counts: DataFrame, most: int) -> dict[str, int]:
    """The counts of up to ``most`` words, down to a frequency that all words above it share.

    That frequency comes from a short table of how many words are how frequent,
    so no candidates of single tasks have to be merged in one place.
    """
    level = F.floor(16 * F.log2("n"))
    least, room = None, most
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.level
    if least is None:
        return {}
    found = counts.filter(level >= least).select("word", "n").toArrow()
    return dict(zip(found.column("word").to_pylist(), found.column("n").to_pylist()))


def _text_groups(batches: Iterator[pa.RecordBatch], texts: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """The subwords of up to ``texts`` rows end to end, each row's number of them, and the rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, texts):
            part = batch.slice(first, texts)
            coded = part.column("subwords").to_pylist()
            yield np.frombuffer(b"".join(coded), np.int32), np.array([len(text) // 4 for text in coded]), part


def fit_to_texts(coded: DataFrame, model: AttentionModel, total: int) -> int:
    """Fit ``model`` to every row of ``coded`` (``row, subwords, round``), which hold ``total`` subwords.

    Few texts go to one learner, several times over. Many are dealt over learners
    that work side by side on the texts of one round and are then averaged, each
    by the number of subwords it learnt from. Returns that number over all rounds.
    """
    steps = max(total // (BATCH * STRIDE), 1)
    learners, passes = max(steps // STEPS, 1), -(-STEPS // steps)
    rounds = ROUNDS if learners > 1 else 1
    learnt = 0
    for number in range(rounds):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = AttentionModel(shared.value.tree, {name: p.copy() for name, p in shared.value.parameters.items()})
            groups = (group[:2] for group in _text_groups(batches, MIXED_TEXTS))
            if passes > 1:
                groups = list(groups) * passes
            seen = own.fit(groups, max(steps * passes // (learners * rounds), 1), number / rounds, (number + 1) / rounds)
            if seen:
                change = np.array_split(own.flat() - shared.value.flat(), PARAMETER_PARTS)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(PARAMETER_PARTS), pa.int32()), "learnt": pa.array([seen // passes] * PARAMETER_PARTS, pa.int64()),
                    "change": pa.array([values.astype(np.float16).tobytes() for values in change], pa.binary()),
                })

        def average(learners: pa.Table) -> pa.Table:
            seen = learners.column("learnt").to_pylist()
            changes = [np.frombuffer(change, np.float16) for change in learners.column("change").to_pylist()]
            mean = sum(n / sum(seen) * change.astype(np.float64) for n, change in zip(seen, changes)).astype(np.float32)
            return pa.table({
                "part": learners.column("part")[:1], "learnt": pa.array([sum(seen)], pa.int64()), "change": pa.array([mean.tobytes()], pa.binary()),
            })

        schema = "part int, learnt long, change binary"
        if learners == 1:
            texts = coded.select("row", "subwords").coalesce(1).sortWithinPartitions("row")
        else:
            texts = coded.filter(F.col("round") == number).select("subwords").coalesce(learners)
        found = texts.mapInArrow(learn, schema).groupBy("part").applyInArrow(average, schema).collect()
        shared.destroy()
        if found:
            learnt += found[0].learnt
            model.move(np.concatenate([np.frombuffer(row.change, np.float32) for row in sorted(found)]))
    return learnt


def score_documents(docs: DataFrame, held_out: Column, tokenizer_path: str) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id, text``); learn from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score``
    (log10 probability by the attention model over subwords).

    Word and subword counts and the fit of the attention model cover all
    training texts. Windows overlap by half, so each subword is scored once,
    with context before it.

    A null text counts as empty: its end alone is scored. Repeated rows are
    scored each, an empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), whole_text().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    training = texts.filter("NOT held_out")
    counts = stored(_word_counts(training.select("text")), "word-counts")
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, n_distinct = words + ends, distinct + (ends > 0)
    base = log10(n_all + n_distinct + 1)

    size = load_tokenizer(tokenizer_path).get_vocab_size()
    end = size - 1
    subwords = _subword_counts(counts, tokenizer_path, size)
    subwords[end] += ends
    model = new_model(subwords)

    frequent = _frequent_words(counts, FREQUENT_WORDS)
    known_words = spark.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words.value
        cache = _CACHES.setdefault(tokenizer_path, _subword_cache(tokenizer_path))
        hold_caches(cache)
        for batch in batches:
            for part, words, counts in _lower_words(batch):
                subwords, n_known, word_logs, rare = _code_words(words, counts, end, cache, known)
                cache.trim()
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "n_tokens": pa.array(counts + 1, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                    "word_logs": pa.array(word_logs, pa.float64()), "subwords": subwords, "rare": rare,
                })

    coded = stored(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            encode,
            "row long, doc_id long, held_out boolean, n_tokens long, n_known long, word_logs double, subwords binary, rare map<string,long>",
        ).withColumn("round", (F.col("row") % ROUNDS).cast("int")),
        "coded-texts", "round",
    )
    fit_to_texts(coded.filter("NOT held_out"), model, int(subwords.sum()))
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subwords, sizes, part in _text_groups(batches, 32):
            logs = shared.value.log_probabilities(subwords, sizes)
            sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes, dtype=np.float64)
            yield part.drop_columns(["subwords"]).append_column("score", pa.array(sums))

    figures = coded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "word_logs", "subwords")
    scored = figures.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, word_logs double, score double")
    rare = (
        coded.select("row", F.explode("rare").alias("word", "times")).join(counts, "word")
        .groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("word_logs") + F.coalesce("rare_logs", F.lit(0.0)) + log10(ends + 1) - F.col("n_tokens") * base).alias("base_score"),
        "score",
    )
