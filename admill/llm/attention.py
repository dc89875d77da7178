"""A small causal self-attention model over subword ids, trained and applied in numpy.

Token ``i`` is predicted from the tokens before it. A text is cut into blocks;
each block is scored once, with the block before it as further context, so the
windows overlap but no token counts twice. The attention of all windows is
computed in one masked batch, and texts in a batch never see each other.

An id is chosen in three steps of 32 choices, its digits to the base 32, which
together give every id a probability of its own.
"""
from __future__ import annotations

import numpy as np

#: Tokens per block, size of a token's vectors, hidden units, and choices per step.
BLOCK, SIZE, HIDDEN, CHOICES = 8, 16, 32, 32
#: Bound of every logit, so that exponentials neither overflow nor vanish.
LIMIT = 30
#: Tokens whose gradients are taken together, at least and at most.
LEAST_BATCH, BATCH = 1 << 12, 1 << 15


class Batches:
    """Windows of about ``size`` places, a lead block and whole blocks of texts: inputs, block texts, the ids' places and the ids.

    Only the places of all ids are kept; a window's arrays are made when it is asked for.
    """

    def __init__(self, ids: np.ndarray, ends: np.ndarray, size: int, start_mark: int):
        starts = np.r_[0, ends[:-1]].astype(np.int64)
        sizes = ends - starts
        blocks = -(-sizes // BLOCK)
        self.size, self.text = size, np.repeat(np.arange(len(ends), dtype=np.int32), blocks)
        self.x = np.zeros(len(self.text) * BLOCK, np.int32)
        # Chunks of text hold far fewer than 2**31 ids.
        self.at = np.repeat(((blocks.cumsum() - blocks) * BLOCK - starts).astype(np.int32), sizes)
        self.at += np.arange(len(ids), dtype=np.int32)
        self.x[self.at[1:]] = ids[:-1]
        # The place of a text's first id has a start mark as input.
        self.x[self.at[starts[sizes > 0]]] = start_mark

    def __len__(self) -> int:
        return -(-len(self.x) // self.size)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, slice]:
        if i >= len(self):
            raise IndexError(i)
        a = i * self.size
        first, last = np.searchsorted(self.at, np.array([a, a + self.size], self.at.dtype))
        lead = min(a, BLOCK)
        text = self.text[(a - lead) // BLOCK : (a + self.size) // BLOCK]
        return self.x[a - lead : a + self.size], text, self.at[first:last].astype(np.int64) - a + lead, slice(first, last)


class AttentionModel:
    """``counts`` are the ids' frequencies, which an untrained model already gives back as probabilities."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        self.vocabulary = len(counts)
        if self.vocabulary > CHOICES**3:
            raise ValueError(f"more than {CHOICES ** 3} ids")
        rng, c = np.random.default_rng(seed), CHOICES
        random = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        zeros = lambda *shape: np.zeros(shape, np.float32)
        shares = np.zeros(c**3)
        shares[: self.vocabulary] = (counts + 0.5) / (counts + 0.5).sum()
        third = shares.reshape(c, c, c)
        log_share = lambda x: np.log(np.maximum(x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300), np.exp(-LIMIT + 1.0))).astype(np.float32)
        # The last row of each step's weights is a bias.
        biased = lambda bias: np.concatenate([zeros(*bias.shape[:-1], SIZE, c), bias[..., None, :]], axis=-2)
        # Each id has four vectors side by side: as input, query, key and value.
        self.p = {
            "tokens": random(self.vocabulary + 1, 4 * SIZE), "distance": zeros(2 * BLOCK),
            "w1": random(SIZE, HIDDEN), "b1": zeros(HIDDEN), "w2": random(HIDDEN, SIZE), "first": biased(log_share(third.sum((1, 2)))[None]),
            "second": biased(log_share(third.sum(2))), "third": biased(log_share(third).reshape(c * c, c)),
        }

    def parameters(self) -> np.ndarray:
        """A copy of all parameters in one array."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def move(self, change: np.ndarray) -> None:
        """Adds a change to all parameters, in the order of ``parameters``."""
        cuts = np.cumsum([v.size for v in self.p.values()])[:-1]
        self.p = {k: v + part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.p.items(), np.split(change, cuts))}

    def _batches(self, ids: np.ndarray, ends: np.ndarray, size: int) -> Batches:
        return Batches(ids, ends, size, self.vocabulary)

    def _forward(self, x: np.ndarray, text: np.ndarray):
        p = self.p
        rows = p["tokens"][x]
        q, k, v = (rows[:, i * SIZE : (i + 1) * SIZE].reshape(-1, BLOCK, SIZE) for i in (1, 2, 3))
        k2, v2 = (np.concatenate([np.concatenate([a[:1] * 0, a[:-1]]), a], axis=1) for a in (k, v))
        weights = (q * np.float32(SIZE**-0.5)) @ np.ascontiguousarray(k2.transpose(0, 2, 1))
        np.clip(weights, -LIMIT, LIMIT, out=weights)
        back = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)
        weights += np.where(back >= 0, p["distance"][np.maximum(back, 0) % (2 * BLOCK)], np.float32(-1e9))
        np.exp(weights, out=weights)
        # A text's first block has nothing before it.
        weights[np.r_[True, text[1:] != text[:-1]], :, :BLOCK] = 0
        weights /= weights @ np.ones((2 * BLOCK, 1), np.float32)
        h = rows[:, :SIZE] + (weights @ v2).reshape(-1, SIZE)
        g = np.maximum(h @ p["w1"] + p["b1"], 0)
        return q, k2, v2, back, weights, h, g, h + g @ p["w2"]

    def _steps(self, group: np.ndarray) -> list[tuple[str, list[tuple[int, int, int]]]]:
        """For each step its weights' name, and which of them hold for which of the rows, sorted by the ids' first two digits."""
        out = []
        for name, of in (("first", group * 0), ("second", group // CHOICES), ("third", group)):
            first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][: len(of)])
            out.append((name, list(zip(of[first].tolist(), first.tolist(), [*first[1:].tolist(), len(of)]))))
        return out

    def _logits(self, z: np.ndarray, steps: list) -> np.ndarray:
        """The logits of all three steps, (step, row, choice); the last column of ``z`` is 1."""
        out = np.empty((3, len(z), CHOICES), np.float32)
        for logits, (name, runs) in zip(out, steps):
            for r, a, b in runs:
                np.matmul(z[a:b], self.p[name][r], out=logits[a:b])
        return np.clip(out, -LIMIT, LIMIT, out=out)

    @staticmethod
    def _chosen(ids: np.ndarray) -> tuple:
        """Where each id's choices stand among the logits."""
        c = CHOICES
        return np.arange(3)[:, None], np.arange(len(ids)), np.stack([ids // (c * c), ids // c % c, ids % c])

    def log_probabilities(self, ids: np.ndarray, ends: np.ndarray, step: int = BATCH) -> np.ndarray:
        """Natural log-probability of each id given those before it in its text; ``ends`` are the texts' ends."""
        out = np.empty(len(ids), np.float32)
        for x, text, at, where in self._batches(ids, ends, step):
            order = np.argsort((ids[where] // CHOICES).astype(np.uint16), kind="stable")
            target = ids[where][order]
            z = self._forward(x, text)[-1][at[order]]
            logits = self._logits(np.c_[z, np.ones(len(z), np.float32)], self._steps(target // CHOICES))
            picked = logits[self._chosen(target)].sum(axis=0)
            part = np.empty_like(picked)
            part[order] = picked - np.log(np.exp(logits, out=logits) @ np.ones(CHOICES, np.float32)).sum(axis=0)
            out[where] = part
        return out

    def _gradients(self, x: np.ndarray, text: np.ndarray, at: np.ndarray, target: np.ndarray) -> dict[str, tuple]:
        """For each parameter the rows met (or all) and their gradients, summed over the targets."""
        p, c, out = self.p, CHOICES, {}
        q, k2, v2, back, weights, h, g, z = self._forward(x, text)
        order = np.argsort((target // c).astype(np.uint16), kind="stable")
        target, at, everything = target[order], at[order], slice(None)
        scored, steps = np.c_[z[at], np.ones(len(at), np.float32)], self._steps(target // c)
        error = self._logits(scored, steps)
        np.exp(error, out=error)
        error /= error @ np.ones((c, 1), np.float32)
        error[self._chosen(target)] -= 1
        inner, part = np.zeros_like(scored), np.empty_like(scored)
        for e, (name, runs) in zip(error, steps):
            change = np.empty((len(runs), SIZE + 1, c), np.float32)
            for i, (r, a, b) in enumerate(runs):
                np.matmul(scored[a:b].T, e[a:b], out=change[i])
                np.matmul(e[a:b], p[name][r].T, out=part[a:b])
            inner += part
            out[name] = np.array([r for r, _, _ in runs], np.int64), change
        del error, e, part
        dz = np.zeros_like(z)
        dz[at] = inner[:, :SIZE]
        dg = (dz @ p["w2"].T) * (g > 0)
        out["w2"], out["w1"], out["b1"] = (everything, g.T @ dz), (everything, h.T @ dg), (everything, dg.sum(0))
        dh = dz + dg @ p["w1"].T
        mixed = dh.reshape(-1, BLOCK, SIZE)
        dw = mixed @ np.ascontiguousarray(v2.transpose(0, 2, 1))
        dw = weights * (dw - (dw * weights) @ np.ones((2 * BLOCK, 1), np.float32))
        distance = np.zeros(2 * BLOCK, np.float32)
        np.add.at(distance, np.maximum(back, 0) % (2 * BLOCK), dw.sum(0) * (back >= 0))
        out["distance"] = everything, distance
        dw *= np.float32(SIZE**-0.5)
        rows = np.empty((len(x), 4 * SIZE), np.float32)
        rows[:, :SIZE], rows[:, SIZE : 2 * SIZE] = dh, (dw @ k2).reshape(-1, SIZE)
        for i, wide in ((2, dw.transpose(0, 2, 1) @ q), (3, weights.transpose(0, 2, 1) @ mixed)):
            wide[:-1, BLOCK:] += wide[1:, :BLOCK]
            rows[:, i * SIZE : (i + 1) * SIZE] = wide[:, BLOCK:].reshape(-1, SIZE)
        met, of = np.unique(x, return_inverse=True)
        change = np.zeros(len(met) * 4 * SIZE, np.float32)
        for a in range(0, len(rows), LEAST_BATCH):
            part = slice(a, a + LEAST_BATCH)
            np.add.at(change, (of[part].astype(np.int64)[:, None] * (4 * SIZE) + np.arange(4 * SIZE)).ravel(), rows[part].ravel())
        out["tokens"] = met, change.reshape(-1, 4 * SIZE)
        return out

    def fit(self, ids: np.ndarray, ends: np.ndarray, least_tokens: int = 0, rate: float = 0.1) -> AttentionModel:
        """Adagrad steps over the texts' tokens in a fixed order of batches: one pass, or as many as give ``least_tokens``."""
        squares = {k: np.full_like(v, 1e-2) for k, v in self.p.items()}
        size = min(max(len(ids) // 64, LEAST_BATCH), BATCH) // BLOCK * BLOCK
        batches = self._batches(ids, ends, size)
        for turn in range(max(-(-least_tokens // max(len(ids), 1)), 1)):
            for i in np.random.default_rng(turn).permutation(len(batches)).tolist():
                x, text, at, where = batches[i]
                for name, (rows, g) in self._gradients(x, text, at, ids[where]).items():
                    squares[name][rows] += g * g
                    self.p[name][rows] -= np.float32(rate) * g / np.sqrt(squares[name][rows])
        return self
