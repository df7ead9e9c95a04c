"""A small causal self-attention language model in NumPy.

It predicts subword ids in two steps: the class of the next id from the ids before it,
by attention, and the id within its class by how often it occurs.  So a softmax runs
over 256 classes, not over the whole vocabulary.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np

WINDOW, STRIDE = 64, 32
TRAITS, WIDTH, CLASSES = 24, 24, 256
#: Windows in one step of learning: some 2,000 predicted ids.
BATCH = 2048 // STRIDE
#: Neighbours that tell ids apart: the most common ids, and one for all others; on each side.
COMMON = 128
SIDES = 2 * (COMMON + 1)


def neighbour_columns(counts: np.ndarray) -> np.ndarray:
    """The column of ``neighbour_places`` that each id counts in."""
    column = np.full(len(counts), COMMON)
    common = np.argsort(-counts, kind="stable")[:COMMON]
    column[common] = np.arange(len(common))
    return column


def neighbour_places(ids: np.ndarray, lengths: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Where each neighbour counts, of ``SIDES`` places for each id, in texts laid end to end."""
    joined = np.ones(len(ids), bool)
    joined[np.cumsum(lengths)[lengths > 0] - 1] = False
    left, right = ids[:-1][joined[:-1]].astype(np.int64), ids[1:][joined[:-1]].astype(np.int64)
    return np.concatenate((right * SIDES + column[left], left * SIDES + COMMON + 1 + column[right]))


def token_traits(counts: np.ndarray, near: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Traits of each id, from the ids it stands next to, and its class: the nearest of some centres."""
    size, seen = len(counts), np.flatnonzero(counts)
    group = rng.integers(0, max(1, min(CLASSES, len(seen))), size)  # ids that no text has are dealt among the classes
    near = near.reshape(size, SIDES).astype(np.float32)
    near = np.sqrt(near / np.maximum(near.sum(1, keepdims=True), 1))
    if not len(seen):
        return np.zeros((size, TRAITS), np.float32), group
    axes = np.linalg.eigh((near * counts[:, None].astype(np.float32)).T @ near)[1][:, ::-1][:, :TRAITS]
    traits = near @ axes
    # Around their mean: a large common part would tie the attention to a single place.
    traits = (traits - traits[seen].mean(0)) / np.maximum(traits[seen].std(0), 1e-3)
    traits[counts == 0] = 0
    centres = traits[np.argsort(-counts, kind="stable")[: min(CLASSES, len(seen))]].copy()
    for _ in range(12):
        distance = (centres**2).sum(1) - 2 * traits[seen] @ centres.T
        own = distance.argmin(1)
        weight = np.bincount(own, counts[seen], len(centres))
        for t in range(TRAITS):
            total = np.bincount(own, counts[seen] * traits[seen, t], len(centres))
            centres[:, t] = np.where(weight > 0, total / np.maximum(weight, 1), centres[:, t])
    group[seen] = own
    return traits.astype(np.float32), group


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


class AttentionModel:
    """One attention layer over windows of ``WINDOW`` ids.

    It begins with how often each id occurs and next to which others (``near``, see
    ``neighbour_places``), and then learns from texts given as arrays of ids.
    """

    def begin(self, counts: np.ndarray, near: np.ndarray, seed: int = 5) -> AttentionModel:
        """Set up traits, classes and first weights."""
        rng, size = np.random.default_rng(seed), len(counts)
        traits, self.group = token_traits(counts, near, rng)
        self.traits = np.vstack((traits, np.zeros((1, TRAITS), np.float32)))  # the last row stands before a text
        often = counts + 0.05
        self.within = np.log10(often / np.bincount(self.group, often, CLASSES)[self.group])
        classes = np.bincount(self.group, counts, CLASSES) + 1
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"in": scale(TRAITS, WIDTH), "place": 0.1 * scale(WINDOW, WIDTH), "out": 0.1 * scale(WIDTH, CLASSES), "bias": np.log(classes / classes.sum()).astype(np.float32)}
        self.w |= {name: scale(WIDTH, WIDTH) for name in ("q", "k", "v", "o")}
        return self

    def fit(self, texts: list[np.ndarray], size: int, steps: int = 400) -> AttentionModel:
        """Learn from texts that fit in memory, of ids below ``size``."""
        ids, lengths = np.concatenate([np.zeros(0, np.int64), *texts]), np.array([len(t) for t in texts], np.int64)
        counts = np.bincount(ids, minlength=size)
        near = np.bincount(neighbour_places(ids, lengths, neighbour_columns(counts)), minlength=size * SIDES)
        self.begin(counts, near)
        passes = -(-steps // max(1, -(-len(self.windows(texts, size)[0]) // BATCH)))
        for part in range(4):
            self.learn(itertools.repeat(texts, -(-passes // 4)), 0.01 * (1 - part / 4))
        return self

    def learn(self, lessons: Iterable[list[np.ndarray]], rate: float, seed: int = 5) -> int:
        """Go through all windows of each lesson, a list of texts, in random order; return their number."""
        rng, step, seen = np.random.default_rng(seed), 0, 0
        speed = {k: np.zeros_like(v) for k, v in self.w.items()}
        moment = {k: np.zeros_like(v) for k, v in self.w.items()}
        for texts in lessons:
            before, after, _ = self.windows(texts, len(self.traits) - 1)
            order = rng.permutation(len(before))
            seen += len(order)
            for at in range(0, len(order), BATCH):
                pick, step = order[at : at + BATCH], step + 1
                for k, g in self._gradients(before[pick], after[pick]).items():
                    speed[k] = 0.9 * speed[k] + 0.1 * g
                    moment[k] = 0.99 * moment[k] + 0.01 * g * g
                    self.w[k] = self.w[k] - np.float32(rate) * (speed[k] / np.float32(1 - 0.9**step)) / (np.sqrt(moment[k] / np.float32(1 - 0.99**step)) + np.float32(1e-7))
        return seen

    @property
    def weights(self) -> np.ndarray:
        """All that ``learn`` changes, as one array."""
        return np.concatenate([v.ravel() for v in self.w.values()])

    @weights.setter
    def weights(self, flat: np.ndarray) -> None:
        cuts = np.cumsum([v.size for v in self.w.values()])[:-1]
        self.w = {k: x.reshape(v.shape).astype(np.float32) for (k, v), x in zip(self.w.items(), np.split(flat, cuts), strict=True)}

    @staticmethod
    def windows(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids before each place, ids at it (-1: already scored or past the end), and each window's text.

        Windows overlap.  A place is scored in the first window that holds it, so all but
        a text's first window score only ids with at least half a window before them.
        """
        lengths = np.array([len(t) for t in texts], np.int64)
        number = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(texts)), number)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
        flat = np.concatenate([np.zeros(0, np.int64), *texts, np.zeros(WINDOW, np.int64)])
        begin = (np.cumsum(lengths) - lengths)[text]
        place = start[:, None] + np.arange(WINDOW)
        inside = place < lengths[text][:, None]
        at = np.minimum(begin[:, None] + place, len(flat) - 1)
        before = np.where((place > 0) & inside, flat[at - 1], size)
        scored = inside & ((start[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
        return before, np.where(scored, flat[at], -1), text

    def _attend(self, h: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        q, k, v = h @ w["q"], h @ w["k"], h @ w["v"]
        mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
        a = _softmax(q @ k.transpose(0, 2, 1) / np.float32(np.sqrt(WIDTH)) + mask)
        o = a @ v
        return {"h": h, "q": q, "k": k, "v": v, "a": a, "o": o, "y": h + o @ w["o"]}

    def _gradients(self, before: np.ndarray, after: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.w, self.traits[before]
        f, counted = self._attend(x @ w["in"] + w["place"]), after >= 0
        error = _softmax(f["y"] @ w["out"] + w["bias"])
        b, t = np.nonzero(counted)
        error[b, t, self.group[after[b, t]]] -= 1
        error *= counted[..., None] / np.float32(max(1, counted.sum()))
        by = lambda left, right: np.tensordot(left, right, ((0, 1), (0, 1)))
        dy = error @ w["out"].T
        do = dy @ w["o"].T
        da = do @ f["v"].transpose(0, 2, 1)
        ds = f["a"] * (da - (da * f["a"]).sum(-1, keepdims=True)) / np.float32(np.sqrt(WIDTH))
        dq, dk, dv = ds @ f["k"], ds.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ do
        dh = dy + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
        return {
            "out": by(f["y"], error), "bias": error.sum((0, 1)), "o": by(f["o"], dy), "q": by(f["h"], dq), "k": by(f["h"], dk),
            "v": by(f["h"], dv), "in": by(x, dh), "place": dh.sum(0),
        }

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text, an array of ids."""
        total = np.zeros(len(texts))
        before, after, text = self.windows(texts, len(self.traits) - 1)
        entry = self.traits @ self.w["in"]
        for s in range(0, len(text), BATCH):
            b, t = np.nonzero(after[s : s + BATCH] >= 0)
            token = after[s : s + BATCH][b, t]
            # Only the places that are scored need a softmax.
            y = self._attend(entry[before[s : s + BATCH]] + self.w["place"])["y"][b, t] @ self.w["out"] + self.w["bias"]
            y -= y.max(1, keepdims=True)
            chance = (y[np.arange(len(y)), self.group[token]] - np.log(np.exp(y).sum(1))) / np.log(10) + self.within[token]
            total += np.bincount(text[s : s + BATCH][b], chance, len(texts))
        return total
