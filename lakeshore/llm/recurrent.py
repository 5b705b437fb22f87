"""A small gated recurrent network over symbols, in numpy.

The output softmax is factored: first a class of symbols, then the symbol within it, so
a step costs about twice the root of the vocabulary. Frequent symbols share classes of
``width``; each of the remaining symbols is a class of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The symbol that ends a text. Reading it clears the state, so each text starts afresh.
END = 0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities of each row, written over ``x``."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def log_of(probabilities: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probabilities, 1e-37))


@dataclass
class Shape:
    """``shared`` symbols in classes of ``width``, then ``single`` symbols; ``hidden`` units."""

    shared: int
    single: int
    width: int
    hidden: int

    @property
    def shared_classes(self) -> int:
        return -(-self.shared // self.width)

    @property
    def sizes(self) -> dict[str, tuple[int, ...]]:
        classes, h = self.shared_classes + self.single, self.hidden
        return {
            "inputs": (self.shared + self.single, 3 * h),
            "recurrent": (h, 3 * h),
            "class_weights": (h, classes),
            "class_bias": (classes,),
            "word_weights": (self.shared_classes, self.width, h),
            "word_bias": (self.shared_classes, self.width),
        }


class Network:
    """The network's parameters are views of one flat vector, so that networks can be averaged."""

    def __init__(self, shape: Shape, flat: np.ndarray | None = None) -> None:
        self.shape = shape
        total = sum(int(np.prod(s)) for s in shape.sizes.values())
        self.flat = np.zeros(total, np.float32) if flat is None else flat.astype(np.float32)
        self.parts = {}
        at = 0
        for name, size in shape.sizes.items():
            self.parts[name] = self.flat[at:at + int(np.prod(size))].reshape(size)
            at += int(np.prod(size))

    @classmethod
    def from_counts(cls, shape: Shape, counts: np.ndarray) -> Network:
        """A network that starts out predicting symbols by their frequency alone."""
        net = cls(shape)
        rng = np.random.default_rng(0)
        for name, scale in (("inputs", 0.3), ("recurrent", 0.5 / np.sqrt(shape.hidden))):
            net.parts[name][...] = rng.normal(0, scale, net.parts[name].shape)
        known = np.zeros(shape.shared_classes * shape.width)
        known[:shape.shared] = counts[:shape.shared] + 0.5
        known = known.reshape(shape.shared_classes, shape.width)
        # Places without a symbol stay impossible.
        net.parts["word_bias"][...] = np.where(known > 0, np.log(np.maximum(known, 1e-9)), -1e4)
        net.parts["class_bias"][...] = np.log(np.concatenate((known.sum(axis=1), counts[shape.shared:] + 0.5)))
        return net

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one symbol per row, and what its gradient needs."""
        h = self.shape.hidden
        state = state * (symbols != END)[:, None]
        given, kept = self.parts["inputs"][symbols], state @ self.parts["recurrent"]
        gates = sigmoid(given[:, :2 * h] + kept[:, :2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        fresh = np.tanh(given[:, 2 * h:] + reset * kept[:, 2 * h:])
        return fresh + update * (state - fresh), (state, symbols, update, reset, fresh, kept[:, 2 * h:])

    def log_probability(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of one target symbol per state."""
        shape, parts = self.shape, self.parts
        shared = targets < shape.shared
        classes = np.where(shared, targets // shape.width, targets - shape.shared + shape.shared_classes)
        out = log_of(softmax(states @ parts["class_weights"] + parts["class_bias"])[np.arange(len(targets)), classes])
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        edges = np.searchsorted(classes[order], np.arange(shape.shared_classes + 1))
        for k in np.flatnonzero(np.diff(edges)):
            rows = order[edges[k]:edges[k + 1]]
            words = softmax(states[rows] @ parts["word_weights"][k].T + parts["word_bias"][k])
            out[rows] += log_of(words[np.arange(len(rows)), targets[rows] % shape.width])
        return out

    def gradient(self, state: np.ndarray, symbols: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss over a window (steps by rows), its gradient, and the state after it.

        Backpropagation stops at the window's start; the state goes on into the next one."""
        shape, parts, h = self.shape, self.parts, self.shape.hidden
        grad = Network(shape)
        states, saved = [], []
        for row in symbols:
            state, kept = self.step(state, row)
            states.append(state)
            saved.append(kept)
        every, flat = np.concatenate(states), targets.ravel()
        n = len(flat)
        shared = np.flatnonzero(flat < shape.shared)
        classes = np.where(flat < shape.shared, flat // shape.width, flat - shape.shared + shape.shared_classes)
        error = softmax(every @ parts["class_weights"] + parts["class_bias"])
        loss = -log_of(error[np.arange(n), classes]).sum()
        error[np.arange(n), classes] -= 1
        error /= n
        grad.parts["class_weights"][...] = every.T @ error
        grad.parts["class_bias"][...] = error.sum(axis=0)
        back = error @ parts["class_weights"].T
        # Class by class, so that the sums over symbols are matrix products.
        shared = shared[np.argsort(classes[shared].astype(np.uint16), kind="stable")]
        edges = np.searchsorted(classes[shared], np.arange(shape.shared_classes + 1))
        for k in np.flatnonzero(np.diff(edges)):
            rows = shared[edges[k]:edges[k + 1]]
            own, place = every[rows], (np.arange(len(rows)), flat[rows] % shape.width)
            error = softmax(own @ parts["word_weights"][k].T + parts["word_bias"][k])
            loss -= log_of(error[place]).sum()
            error[place] -= 1
            error /= n
            grad.parts["word_bias"][k] = error.sum(axis=0)
            grad.parts["word_weights"][k] = error.T @ own
            back[rows] += error @ parts["word_weights"][k]

        back = back.reshape(len(symbols), -1, h)
        later = np.zeros_like(state)
        given = np.empty((*symbols.shape, 3 * h), np.float32)
        for t in range(len(symbols) - 1, -1, -1):
            before, read, update, reset, fresh, kept = saved[t]
            later = later + back[t]
            d_fresh = later * (1 - update) * (1 - fresh * fresh)
            d_update = later * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * kept * reset * (1 - reset)
            given[t] = np.concatenate((d_update, d_reset, d_fresh), axis=1)
            through = np.concatenate((d_update, d_reset, d_fresh * reset), axis=1)
            grad.parts["recurrent"] += before.T @ through
            later = (later * update + through @ parts["recurrent"].T) * (read != END)[:, None]
        order = np.argsort(symbols, axis=None, kind="stable")
        met, first = np.unique(symbols.ravel()[order], return_index=True)
        grad.parts["inputs"][met] = np.add.reduceat(given.reshape(n, -1)[order], first)
        return loss / n, grad.flat, state

    def train(self, symbols: np.ndarray, rate: float, streams: int = 64, steps: int = 16) -> float:
        """One pass over texts that follow each other, each begun by ``END``; the mean loss.

        The texts run in parallel streams. Adam adapts the rate to each parameter."""
        length = (len(symbols) - 1) // streams
        if length < 1:
            return 0.0
        read = symbols[:length * streams].reshape(streams, length).T
        follow = symbols[1:length * streams + 1].reshape(streams, length).T
        state = np.zeros((streams, self.shape.hidden), np.float32)
        mean, square, losses = np.zeros_like(self.flat), np.zeros_like(self.flat), []
        for turn, at in enumerate(range(0, length, steps), 1):
            loss, grad, state = self.gradient(state, read[at:at + steps], follow[at:at + steps])
            losses.append(loss)
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            self.flat -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
        return float(np.mean(losses))

    def score(self, symbols: np.ndarray, bounds: np.ndarray, window: int = 1 << 13) -> np.ndarray:
        """Natural log probability of each text ``symbols[bounds[i]:bounds[i + 1]]``, whole.

        The longest texts come first, so those still running are always the first rows.
        Their states are carried from window to window until each text has ended."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins = bounds[:-1][order]
        running = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
        out = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.shape.hidden), np.float32)
        read = np.full(len(lengths), END, symbols.dtype)
        t = 0
        while t < len(running):
            states, targets, rows = [], [], []
            held = 0
            while t < len(running) and (held < window or not held):
                n = int(running[t])
                state, _ = self.step(state[:n], read[:n])
                read = symbols[begins[:n] + t]
                states.append(state)
                targets.append(read)
                rows.append(order[:n])
                held += n
                t += 1
            found = self.log_probability(np.concatenate(states), np.concatenate(targets).astype(np.int64))
            out += np.bincount(np.concatenate(rows), found, minlength=len(out))
        return out
