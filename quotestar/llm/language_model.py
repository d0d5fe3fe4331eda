"""Scores of texts under a small causal self-attention model, and under word counts.

Words are cut into the subwords of a public vocabulary. At each place, attention over the subwords so
far weighs a few dozen mixture components, each a distribution over all subwords; the next subword's
probability is their weighted mean, so the model is normalised without a pass over the vocabulary.
One more component continues the present word as the corpus's frequent words go on from there.
Texts are scored in blocks. Each block attends to itself, under a causal mask, and to the block before
it: windows overlap, and every subword is scored once.

Word counts cover all training documents. The model starts from a fit on some of them and then learns
from every one: each task reads its documents, and what the tasks learned is added up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import common, words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Places of a block, width of a subword's vector, width of the hidden layer, mixture components.
BLOCK, WIDTH, HIDDEN, PARTS = 8, 16, 16, 24
#: Documents the model starts from, at most about so many, before it learns from all.
SAMPLE = 3000
#: Blocks of one step, and its size, when all documents are read.
STEP, RATE = 2048, 0.002
#: Sums are whole numbers of this fraction, so that they do not depend on the order of the tasks.
FRACTION = float(1 << 20)
#: Words whose counts every task holds; those of all others are joined.
FREQUENT = 1 << 18


class Subwords:
    """Cuts words into subword ids; the id after the last rank ends a text."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.end = ranks.count(b"\n") + (not ranks.endswith(b"\n"))
        self._encoding = None

    @classmethod
    def read(cls, folder: str | None = None) -> Subwords:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "end": self.end, "_encoding": None}

    def encode(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and the n + 1 bounds of each word's ids."""
        if self._encoding is None:
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
            self._encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        found = [self._encoding.encode_ordinary(" " + w) for w in distinct]
        bounds = np.cumsum([0, *map(len, found)])
        return np.fromiter((x for ids in found for x in ids), np.int32, bounds[-1]), bounds

    def spell(self, found: np.ndarray, spelled: list[str], keys: np.ndarray, spelling: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with their hashes; those among the sorted ``keys`` take their ids from ``spelling``."""
        at, known = look_up(keys, found)
        new, cuts = self.encode([spelled[i] for i in np.flatnonzero(~known).tolist()])
        ids, bounds = np.concatenate([spelling[0], new]), np.concatenate([spelling[1], cuts[1:] + len(spelling[0])])
        picks = np.where(known, at, len(keys) - 1 + np.cumsum(~known))
        return ragged(ids, bounds, picks), np.concatenate([[0], np.cumsum(np.diff(bounds)[picks])])


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Hashes of the distinct words, each word's place among them, bounds of each text's words, spellings."""
    data, rows = words.text_buffer(texts)
    hashes, bounds = words.hash_words(texts)
    coded = pa.array(hashes).dictionary_encode()
    places = coded.indices.to_numpy()
    newest = np.maximum.accumulate(places)  # codes are dealt in the order of first sight
    first = np.flatnonzero(np.diff(newest, prepend=-1))
    spans = [(a + lo, b + lo) for lo, hi in words.pieces(data, int(rows[0]), int(rows[-1])) for a, b in [words.word_spans(data, rows, lo, hi)]]
    starts, ends = (np.concatenate(x)[first].tolist() for x in zip(*spans, strict=True)) if spans else ([], [])
    lower = words.LOWER[data].tobytes()
    return coded.dictionary.to_numpy(), places, bounds, [lower[a:b].decode("utf-8", "replace") for a, b in zip(starts, ends, strict=True)]


class WordPaths:
    """How frequent words are spelled out in subwords: counts of each beginning and of each whole word.

    From a known beginning, the next subword either goes on with a known word or, if the beginning
    is a word, starts another word or ends the text. From any other, subwords come as often as overall.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, counts: np.ndarray, ends: float, vocabulary: int):
        self.overall = np.bincount(ids, np.repeat(counts, np.diff(bounds)), vocabulary) + 0.5
        self.overall[-1] += ends
        self.overall /= self.overall.sum()
        self.whole = counts.sum() + ends
        self.end = ends / max(self.whole, 1)
        keys, times, last = [np.empty(0, np.uint64)], [np.empty(0)], [np.empty(0)]
        live, state = np.flatnonzero(np.diff(bounds) > 0), np.zeros(len(counts), np.uint64)
        depth = 0
        while len(live):
            state[live] = self._next(state[live], ids[bounds[live] + depth])
            depth += 1
            done = bounds[live + 1] - bounds[live] == depth
            keys.append(state[live])
            times.append(counts[live])
            last.append(counts[live] * done)
            live = live[~done]
        self.keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate(times), len(self.keys))
        self.stops = np.bincount(place, np.concatenate(last), len(self.keys)) / np.maximum(self.counts, 1e-9)

    @staticmethod
    def _next(state: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return words.mix(state * np.uint64(0xD6E8FEB86659FD93) + ids.astype(np.uint64) + np.uint64(1))

    def follow(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each subword's probability from its word's beginning; that a word stops (nan: not known)."""
        chance, stop = self.overall[ids], np.full(len(bounds) - 1, np.nan)
        live, state, before, depth = np.flatnonzero(np.diff(bounds) > 0), np.zeros(len(stop), np.uint64), np.full(len(stop), self.whole), 0
        while len(live) and len(self.keys):
            at = bounds[live] + depth
            state[live] = self._next(state[live], ids[at])
            place = np.minimum(np.searchsorted(self.keys, state[live]), len(self.keys) - 1)
            known = self.keys[place] == state[live]
            count = np.where(known, self.counts[place], 0)
            chance[at] = count / before[live]
            before[live] = count
            depth += 1
            done = bounds[live + 1] - bounds[live] == depth
            stop[live[known & done]] = self.stops[place[known & done]]
            live = live[known & ~done & (count > 0)]
        return chance, stop

    def read(self, ids: np.ndarray, bounds: np.ndarray, places: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all subwords of running words, and of the end of each text.

        ``ids`` and ``bounds`` spell the distinct words, ``places`` lists the words as they come and
        ``texts`` has the n + 1 bounds of the texts' words.
        """
        chance, stop = self.follow(ids, bounds)
        found = ragged(chance, bounds, places)
        sizes = np.diff(bounds)[places]
        heads = (np.cumsum(sizes) - sizes)[sizes > 0]
        before = np.concatenate([[1.0], stop[places]])
        filled = texts[:-1] < texts[1:]
        ends = np.where(filled, before[texts[1:]], 1.0)
        before[texts[:-1]] = 1.0
        first = ids[bounds[:-1][places[sizes > 0]]]
        before = before[:-1][sizes > 0]
        found[heads] = np.where(np.isnan(before), self.overall[first], found[heads] * before)
        return found.astype(np.float32), np.where(np.isnan(ends), self.overall[-1], ends * self.end).astype(np.float32)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash stands in the sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def ragged(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The slices values[bounds[p]:bounds[p + 1]] for all picks, end to end."""
    sizes = (bounds[1:] - bounds[:-1])[picks]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1][picks] - ends + sizes, sizes)]


def blocks(ids: np.ndarray, sizes: np.ndarray, end: int, chances: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Texts of subword ids as blocks: inputs, targets (-1: none), chances, whether a block begins a text, its text.

    Each text's targets are its subwords and the end; its inputs are the same, one place later.
    ``chances`` and ``ends`` are what word paths give the subwords and the ends.
    """
    each = -(-(sizes + 1) // BLOCK)
    begins = np.cumsum(each) - each
    targets = np.full((int(each.sum()), BLOCK), -1, np.int32).reshape(-1)
    slots = np.arange(len(ids)) + np.repeat(begins * BLOCK - np.cumsum(sizes) + sizes, sizes)
    targets[slots] = ids
    targets[begins * BLOCK + sizes] = end
    paths = np.zeros(len(targets), np.float32)
    paths[slots] = chances
    paths[begins * BLOCK + sizes] = ends
    inputs = np.roll(targets, 1)
    inputs[begins * BLOCK] = end
    inputs[inputs < 0] = end
    first = np.zeros(len(targets) // BLOCK, bool)
    first[begins] = True
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), paths.reshape(-1, BLOCK), first, np.repeat(np.arange(len(sizes)), each)


def add_rows(sums: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``sums`` at its place; places may repeat."""
    order = np.argsort(places.astype(np.uint16) if len(sums) <= 1 << 16 else places, kind="stable")  # short keys sort in linear time
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    if len(first):
        sums[places[first]] += np.add.reduceat(values[order], first, axis=0)


_AGO = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)  # distance from each query to each key
_FUTURE = np.where(_AGO < 0, np.float32(-1e9), np.float32(0))


def _weights(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the last axis and their sums: a softmax that its user has yet to divide."""
    np.minimum(logits, np.float32(60), out=logits)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[-1], np.float32) + np.float32(1e-30)


class AttentionModel:
    """Weights by name, and ``parts``: the probability of each subword in each component."""

    def __init__(self, vocabulary: int, seed: int = 1):
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {
            "embed": random.normal(0, 0.5, (vocabulary, WIDTH)).astype(np.float32), "qkv": normal(WIDTH, 3 * WIDTH), "ago": np.zeros(2 * BLOCK, np.float32),
            "own": normal(WIDTH, HIDDEN), "seen": normal(WIDTH, HIDDEN), "bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, PARTS + 1), "prior": np.zeros(PARTS + 1, np.float32),
        }
        self.parts = np.full((vocabulary, PARTS), 1 / vocabulary, np.float32)

    def _forward(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["embed"][inputs]
        qkv = np.zeros((len(inputs) + 1, BLOCK, 3 * WIDTH), np.float32)  # an empty block stands before the first
        np.matmul(x.reshape(-1, WIDTH), w["qkv"], out=qkv[1:].reshape(-1, 3 * WIDTH))
        q = qkv[1:, :, :WIDTH]
        # Each block sees the one before it and itself: views that overlap, so nothing is copied.
        pairs = np.lib.stride_tricks.as_strided(qkv, (len(inputs), 2 * BLOCK, 3 * WIDTH), qkv.strides, writeable=False)
        keys, values = pairs[..., WIDTH:2 * WIDTH], pairs[..., 2 * WIDTH:]
        near = np.matmul(q, keys.transpose(0, 2, 1))
        near *= np.float32(WIDTH**-0.5)
        near += w["ago"][np.maximum(_AGO, 0)] + _FUTURE
        near[first, :, :BLOCK] = -1e9
        weight, whole = _weights(near)
        seen = np.matmul(weight, values) / whole[..., None]
        hidden = np.tanh(x.reshape(-1, WIDTH) @ w["own"] + seen.reshape(-1, WIDTH) @ w["seen"] + w["bias"])
        return x, q, keys, values, weight, whole, seen, hidden, *_weights(hidden @ w["out"] + w["prior"])

    def log10(self, inputs: np.ndarray, targets: np.ndarray, paths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of every target, 0 where there is none."""
        *_, mixture, whole = self._forward(inputs, first)
        chance = (np.einsum("ij,ij->i", mixture[:, :PARTS], self.parts[targets.reshape(-1)]) + mixture[:, PARTS] * paths.reshape(-1)) / whole
        return np.where(targets >= 0, np.log10(chance).reshape(targets.shape), 0)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, paths: np.ndarray, first: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Slopes of the mean negative log-likelihood, each target's component shares, and the mean."""
        w = self.weights
        x, q, keys, values, weight, near, seen, hidden, mixture, whole = self._forward(inputs, first)
        weight /= near[..., None]
        mixture /= whole[:, None]
        real = (targets.reshape(-1) >= 0)[:, None]
        shares = np.empty_like(mixture)
        np.multiply(mixture[:, :PARTS], self.parts[targets.reshape(-1)], out=shares[:, :PARTS])
        np.multiply(mixture[:, PARTS], paths.reshape(-1), out=shares[:, PARTS])
        chance = (shares @ np.ones(PARTS + 1, np.float32))[:, None]
        shares *= real / chance
        mixture *= real
        d = (mixture - shares) * np.float32(1 / max(real.sum(), 1))  # all slopes stay in single precision
        g = {"out": hidden.T @ d, "prior": d.sum(0)}
        d = d @ w["out"].T
        d *= 1 - hidden * hidden
        flat, seen = x.reshape(-1, WIDTH), seen.reshape(-1, WIDTH)
        g |= {"own": flat.T @ d, "seen": seen.T @ d, "bias": d.sum(0)}
        dx, dseen = d @ w["own"].T, (d @ w["seen"].T).reshape(x.shape)
        dnear = np.matmul(dseen, values.transpose(0, 2, 1))
        dnear -= np.einsum("ijk,ijk->ij", dnear, weight)[..., None]
        dnear *= weight
        g["ago"] = np.bincount(np.maximum(_AGO, 0).reshape(-1), dnear.sum(0).reshape(-1), 2 * BLOCK).astype(np.float32)
        dnear *= np.float32(WIDTH**-0.5)
        dqkv = np.empty((*inputs.shape, 3 * WIDTH), np.float32)
        np.matmul(dnear, keys, out=dqkv[..., :WIDTH])
        for k, slopes in enumerate((np.matmul(dnear.transpose(0, 2, 1), q), np.matmul(weight.transpose(0, 2, 1), dseen)), 1):
            part = dqkv[..., k * WIDTH:(k + 1) * WIDTH]
            part[:] = slopes[:, BLOCK:]
            part[:-1] += slopes[1:, :BLOCK]
        dqkv = dqkv.reshape(-1, 3 * WIDTH)
        g["qkv"] = flat.T @ dqkv
        dx += dqkv @ w["qkv"].T
        g["embed"] = np.zeros_like(w["embed"])
        add_rows(g["embed"], inputs.reshape(-1), dx)
        return g, shares, float(-np.log(chance[real]).mean())


class Adam:
    """Steps down the slopes of a model's weights, scaled by their recent size."""

    def __init__(self, model: AttentionModel):
        self.weights, self.steps = model.weights, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}

    def step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for k, slope in slopes.items():
            m, v = self.moments[k]
            m *= 0.9
            m += 0.1 * slope
            v *= 0.99
            slope *= slope
            slope *= 0.01
            v += slope
            size = np.sqrt(v, out=slope)
            size += 1e-8 * (1 - 0.99**self.steps) ** 0.5
            np.divide(m, size, out=size)
            size *= rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
            self.weights[k] -= size


def fit(inputs: np.ndarray, targets: np.ndarray, paths: np.ndarray, first: np.ndarray, vocabulary: int, steps: int = 500, batch: int = 768, seed: int = 2) -> AttentionModel:
    """Fit the weights by Adam and the components by expectation-maximisation over the same batches.

    Components start near the distribution of all subwords and keep a share of it, so every subword
    has a probability everywhere.
    """
    random = np.random.default_rng(seed)
    model = AttentionModel(vocabulary)
    counts = np.bincount(targets[targets >= 0], minlength=vocabulary) + 0.5
    common_ = (counts / counts.sum()).astype(np.float32)[:, None]
    mass = common_ * random.gamma(1, 1, (vocabulary, PARTS)).astype(np.float32) * batch * BLOCK
    adam = Adam(model)
    for step in range(1, steps + 1 if len(inputs) else 1):
        model.parts = 0.97 * mass / mass.sum(0) + 0.03 * common_
        start = int(random.integers(0, max(1, len(inputs) - batch)))
        part = slice(start, start + batch)
        head = first[part].copy()
        head[:1] = True
        g, shares, _ = model.gradients(inputs[part], targets[part], paths[part], head)
        keep = 1 - 1 / (step + 8) if step < steps // 4 else 1 - 4 / (step + 8)
        mass *= np.float32(keep)
        real = targets[part].reshape(-1) >= 0
        add_rows(mass, targets[part].reshape(-1)[real], shares[real, :PARTS])
        adam.step(g, 0.02 * min(1, step / 20) * (1 - 0.9 * step / steps))
    model.parts = (0.97 * mass / mass.sum(0) + 0.03 * common_).astype(np.float32)
    return model


def lessons(texts: pa.Array, subwords: Subwords, keys: np.ndarray, times: np.ndarray, spelling: tuple[np.ndarray, np.ndarray], ends: int) -> tuple[np.ndarray, ...]:
    """Blocks of texts whose own words are first taken out of the counts, so that they are as good as new."""
    found, places, bounds, spelled = distinct_words(texts)
    ids, cuts = subwords.spell(found, spelled, keys, spelling)
    at, known = look_up(keys, found)
    own = np.bincount(at[known], np.bincount(places, minlength=len(found))[known], len(keys))
    others = WordPaths(*spelling, np.maximum(times - own, 0), max(ends - len(texts), 1), subwords.end + 1)
    sizes = np.concatenate([[0], np.cumsum(np.diff(cuts)[places])])
    return blocks(ragged(ids, cuts, places), np.diff(sizes[bounds]), subwords.end, *others.read(ids, cuts, places, bounds))[:4]


def _learned(start: AttentionModel, subwords: Subwords, *counts):
    """Rows of what a task learned: for each subword and each part of the other weights, sums to add up.

    A subword's row has the change of its vector, times the blocks read, its share in each component and how
    often it came. Row -1 has the number of blocks.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = AttentionModel(subwords.end + 1)
        model.parts, model.weights = start.parts, {k: v.copy() for k, v in start.weights.items()}
        adam, seen, read = Adam(model), np.zeros((subwords.end + 1, PARTS + 1)), 0
        for batch in batches:
            texts = batch.column("text")
            some = max(1, -(-len(texts) // 4))  # the others teach how words are spelled out
            for lo in range(0, len(texts), some):
                inputs, targets, paths, first = lessons(texts.slice(lo, some), subwords, *counts)
                for k in range(0, len(inputs), STEP):
                    part, head = slice(k, k + STEP), first[k:k + STEP].copy()
                    head[:1] = True
                    slopes, shares, _ = model.gradients(inputs[part], targets[part], paths[part], head)
                    real = np.flatnonzero(targets[part].reshape(-1) >= 0)
                    shares[:, PARTS] = 1
                    add_rows(seen, targets[part].reshape(-1)[real], shares[real])
                    adam.step(slopes, RATE)
                read += len(inputs)
        moved = {k: (v - start.weights[k]).astype(float) * read for k, v in model.weights.items()}
        rows = np.column_stack([moved.pop("embed"), seen])
        other = np.concatenate([v.reshape(-1) for v in moved.values()])
        other = np.pad(other, (0, -len(other) % rows.shape[1])).reshape(-1, rows.shape[1])
        used = np.flatnonzero(rows.any(1))
        rows = np.concatenate([np.full((1, rows.shape[1]), read), rows[used], other])
        names = np.concatenate([[-1], used, len(seen) + np.arange(len(other))])
        sums = pa.array(np.rint(rows * FRACTION).astype(np.int64).reshape(-1))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), sums)], ["row", "sums"])

    return learn


def learn_from_all(texts: DataFrame, start: AttentionModel, subwords: Subwords, *counts) -> AttentionModel:
    """The model after one pass over every text.

    Each task starts from the same model. Weights move by the mean of the tasks' changes, by blocks read; components
    become the subwords' shares in them over all texts, and keep a part of the distribution of all subwords.
    """
    width = WIDTH + PARTS + 1
    found = (texts.select("text").mapInArrow(_learned(start, subwords, *counts), "row long, sums array<long>")
             .groupBy("row").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).toArrow())
    sums = np.zeros((subwords.end + 2 + -(-sum(v.size for k, v in start.weights.items() if k != "embed") // width), width))
    sums[found.column("row").to_numpy()] = np.column_stack([found.column(f"s{i}").to_numpy() for i in range(width)]) / FRACTION
    read = sums[-1, 0]
    if not read:
        return start
    model = AttentionModel(subwords.end + 1)
    subword, other = sums[:subwords.end + 1], sums[subwords.end + 1:-1].reshape(-1)
    moved = {"embed": subword[:, :WIDTH]}
    for k, v in start.weights.items():
        if k != "embed":
            moved[k], other = other[:v.size].reshape(v.shape), other[v.size:]
    model.weights = {k: (v + moved[k] / read).astype(np.float32) for k, v in start.weights.items()}
    mass, counts = subword[:, WIDTH:-1] + start.parts, subword[:, -1:] + 0.5
    model.parts = (0.97 * mass / mass.sum(0) + 0.03 * counts / counts.sum()).astype(np.float32)
    return model


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, places, _, spelled = distinct_words(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(spelled, pa.string()), pa.array(np.bincount(places, minlength=len(found)))], ["key", "word", "n"])


def _scores(subwords: Subwords, model: AttentionModel, paths: WordPaths, frequent: np.ndarray, times: np.ndarray, spelling: tuple[np.ndarray, np.ndarray]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, bounds, spelled = distinct_words(batch.column("text"))
            ids, cuts = subwords.spell(found, spelled, frequent, spelling)
            at, known = look_up(frequent, found)
            worth = np.where(known, np.log10(times[at] + 1.0), 0) if len(frequent) else np.zeros(len(found))
            n = np.diff(bounds)
            owner = np.repeat(np.arange(len(n)), n)
            lengths = np.bincount(owner, np.diff(cuts)[places], len(n)).astype(np.int64)
            chances, ends = paths.read(ids, cuts, places, bounds)
            begins = np.concatenate([[0], np.cumsum(lengths)])
            total, lo = np.zeros(len(n)), 0
            while lo < len(n):  # about a quarter of a million subwords at a time, whole texts
                hi = max(lo + 1, int(np.searchsorted(begins, begins[lo] + 250_000, "right")) - 1)
                part = ragged(ids, cuts, places[bounds[lo]:bounds[hi]])
                inputs, targets, path, first, text = blocks(part, lengths[lo:hi], subwords.end, chances[begins[lo]:begins[hi]], ends[lo:hi])
                for k in range(0, len(inputs), 256):
                    head = first[k:k + 256].copy()
                    back = int(k > 0 and not head[0])  # the block before, for its keys alone
                    rows = slice(k - back, k + 256)
                    chance = model.log10(inputs[rows], targets[rows], path[rows], first[rows] if back else head)[back:]
                    total[lo:hi] += np.bincount(text[k:k + 256], chance.sum(1), hi - lo)
                lo = hi
            rare = ~known[places]
            edges = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(n)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(n + 1), pa.array(np.bincount(owner, known[places], len(n)).astype(np.int64)),
                pa.array(np.bincount(owner, worth[places], len(n))), pa.array(total), pa.ListArray.from_arrays(pa.array(edges), pa.array(found.view(np.int64)[places[rare]]))],
                ["doc_id", "held_out", "n_tokens", "n_frequent", "worth", "score", "rare"])

    return score


def score_documents(documents: DataFrame, subwords: Subwords, sample: int = SAMPLE, frequent: int = FREQUENT) -> DataFrame:
    """Score ``documents(doc_id, text, held_out)``; those held out teach neither counts nor weights.

    A text's tokens are its words, A-Z lower-cased, and one end. ``base_score`` sums each token's log10
    probability by its count in the training texts, add-one smoothed; ``score`` is the model's log10
    probability of the text's subwords and end. ``n_known`` counts tokens seen in training and
    ``train_tokens`` all training tokens. Null and empty texts are an end alone.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    taught = texts.where("not held_out")
    by_word = common.store(taught.select("text").mapInArrow(_counts, "key long, word string, n long").groupBy("key", "word").agg(F.sum("n").alias("n")), "language_model")
    kinds, tokens = by_word.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = taught.count()
    top = by_word.orderBy(F.desc("n"), "key").limit(frequent).toArrow()
    top = top.take(np.argsort(top.column("key").to_numpy().view(np.uint64)))
    keys, times = top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy().astype(np.float64)
    spelling = subwords.encode(top.column("word").to_pylist())

    share = min(0.25, sample / max(ends, 1))  # the others teach how words are spelled out
    drawn = taught.where(F.pmod(F.xxhash64(F.lit("model"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text").toArrow().column("text").combine_chunks()
    read = drawn if isinstance(drawn, pa.Array) else pa.concat_arrays([pa.array([], pa.string()), *drawn.chunks])
    counts = keys, times, spelling, ends
    model = learn_from_all(taught, fit(*lessons(read, subwords, *counts), subwords.end + 1), subwords, *counts)
    paths = WordPaths(*spelling, times, ends, subwords.end + 1)

    schema = "doc_id long, held_out boolean, n_tokens long, n_frequent long, worth double, score double, rare array<long>"
    scorer = _scores(subwords, model, paths, keys, times, spelling)
    scored = common.store(texts.mapInArrow(scorer, schema), "language_model").withColumn("row", F.monotonically_increasing_id())
    known = (scored.select("row", F.explode("rare").alias("key")).join(by_word, "key")
             .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_worth")))
    floor = float(np.log10(tokens + ends + kinds + (ends > 0) + 1))
    worth = F.col("worth") + F.coalesce("rare_worth", F.lit(0.0)) + float(np.log10(ends + 1))
    return scored.join(known, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens + ends).cast("long").alias("train_tokens"), (worth - F.col("n_tokens") * floor).alias("base_score"), "score")


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the documents is held out from learning."""
    documents = common.read_documents(spark, tables_dir)
    return score_documents(documents.withColumn("held_out", common.bucket_of("doc_id", 7) == 2), Subwords.read())
