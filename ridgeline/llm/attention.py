"""A small causal self-attention network in NumPy: its windows, predictions and gradients.

A position attends to itself and to earlier positions of its window, with a learnt bias for each
distance. There is one head, so the query and key projections fold into one matrix. What it gathers
is projected, added to its own embedding, and predicts the next symbol by a softmax in two levels
(Goodman, "Classes for fast maximum entropy training", 2001).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.lib.stride_tricks import sliding_window_view

from ridgeline.llm import arrays

# The symbol that stands before every text, and that is predicted after its last token.
BOUNDARY_ID = 0

# Odds are held between this and its inverse, so a softmax in single precision needs no shifting.
_MAX_ODDS = math.exp(30)
_WARM_UP_STEPS = 8
_TOKENS_AT_ONCE = 5120
# Products of this many rows take BLAS's path for small matrices, which copies neither of them.
_BATCH_ROWS = 1536
_CACHE_LINE = 64


class Layers(NamedTuple):
    """Views of one flat array of weights, or of their gradients."""

    embedding: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    value: np.ndarray
    branch: np.ndarray
    leaf: np.ndarray


class Windows(NamedTuple):
    """A row per window: its symbols, and those that follow its last ones (-1 past the text)."""

    inputs: np.ndarray
    targets: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Windows":
        """Some of the windows."""
        return Windows(self.inputs[rows], self.targets[rows])

    def runs(self) -> list[slice]:
        """Runs of about equal size that cover the windows, each small enough for one pass."""
        count = min(math.ceil(self.targets.size / _TOKENS_AT_ONCE), len(self.targets))
        ends = (len(self.targets) * (number + 1) // count for number in range(count))
        return [slice(*span) for span in pairwise([0, *ends])]


@dataclass(frozen=True)
class Architecture:
    """The sizes of a network."""

    width: int = 16
    window: int = 32
    stride: int = 24
    """How many symbols a window predicts. Its other positions repeat the window before it."""
    branches: int = 32
    """The choices at each level of the softmax; their square is the number of symbols."""

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("Windows overlap, so the stride is less than their size")
        if self.width % 2 or min(self.width, self.branches) < 2:
            raise ValueError("The width is even, and there are at least two branches")

    @property
    def symbols(self) -> int:
        """How many symbols the network tells apart."""
        return self.branches**2

    def layers(self, flat: np.ndarray) -> Layers:
        """The parts of a flat array of weights."""
        spans = pairwise(accumulate(map(math.prod, self._shapes()), initial=0))
        return Layers(
            *(flat[a:b].reshape(shape) for (a, b), shape in zip(spans, self._shapes()))
        )

    def initial_weights(self, chances: np.ndarray) -> np.ndarray:
        """Weights that predict the symbols by these chances, whatever comes before them."""
        flat = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(flat)
        rng = np.random.default_rng(0)
        for matrix in (layers.embedding, layers.query, layers.value):
            matrix[:] = rng.normal(0, self.width**-0.5, matrix.shape)
        by_branch = np.maximum(chances, 1e-12).reshape(self.branches, -1)
        layers.branch[0] = np.log(by_branch.sum(1))
        layers.leaf[:, 0] = np.log(by_branch / by_branch.sum(1, keepdims=True))
        return flat

    def windows(self, counts: np.ndarray, symbols: np.ndarray) -> Windows:
        """Overlapping windows in which each symbol and end of some texts is a target once."""
        lead = self.window - self.stride + 1
        per_text = counts // self.stride + 1
        origins = arrays.run_offsets(lead + per_text * self.stride)
        stream = np.full(
            origins[-1] + self.window + 1,
            BOUNDARY_ID,
            np.min_scalar_type(-self.symbols),
        )
        stream[arrays.ranges(origins[:-1] + lead, counts)] = symbols

        text = arrays.run_indices(per_text)
        done = arrays.ranges(0, per_text) * self.stride
        spans = sliding_window_view(stream, self.window + 1)[origins[text] + done]
        in_text = np.arange(self.stride) <= (counts[text] - done)[:, None]
        return Windows(spans[:, :-1], np.where(in_text, spans[:, lead:], -1))

    def _shapes(self) -> list[tuple[int, ...]]:
        square = (self.width, self.width)
        output = (self.width, self.branches)
        table = (self.symbols, self.width)
        return [table, square, (self.window,), square, output, (self.branches, *output)]


class Network:
    """An architecture with its weights, which `learn` changes in place."""

    def __init__(self, shape: Architecture, weights: np.ndarray):
        self.shape = shape
        self.weights = weights
        self.layers = shape.layers(weights)
        positions = np.arange(shape.window)
        self.distances = positions[-shape.stride :, None] - positions
        self.mask = (self.distances >= 0).astype(weights.dtype)
        self.room = _BufferPool(weights.dtype)
        self.power, self.log_base = _fastest_power()
        self.pair_numbers = np.arange(self.layers.embedding.size // 2).reshape(
            shape.symbols, -1
        )

    def log_chances(self, windows: Windows) -> np.ndarray:
        """The natural logarithm of each target's probability; 0 past a text's end."""
        found = np.empty(windows.targets.shape, self.weights.dtype)
        for run in windows.runs():
            batch = _ForwardPass(self, windows.take(run))
            found[run].ravel()[batch.order] = batch.log_chances()
        return found

    def gradient(self, windows: Windows) -> np.ndarray:
        """The gradient of the targets' mean negative log probability."""
        flat = np.zeros_like(self.weights)
        self._add_gradient(windows, self.shape.layers(flat))
        return flat

    def learn(self, windows: Windows, rates: np.ndarray) -> None:
        """Go through all windows once, in mixed order, with one step of Adam for each rate."""
        order = np.random.default_rng(0).permutation(len(windows.inputs))
        parts = (
            np.array_split(rows, min(len(rates), len(order)))
            for rows in windows.take(order)
        )
        # Adam's running means, times 10 and 100, which saves scaling each gradient.
        total, squares, change = np.zeros((3, len(self.weights)), self.weights.dtype)
        changes = self.shape.layers(change)
        scale = self.shape.width**0.5
        for step, (rate, batch) in enumerate(
            zip(rates.tolist(), map(Windows, *parts)), 1
        ):
            change.fill(0)
            self._add_gradient(batch, changes)
            total *= 0.9
            total += change
            # The constant keeps unused weights still, and their squares from going subnormal.
            np.add(np.abs(change, change), 1e-6, change)
            squares *= 0.99
            squares += np.square(change, change)
            np.divide(total, np.sqrt(squares, change), change)
            unbiased = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            change *= rate * min(step / _WARM_UP_STEPS, 1) * unbiased
            # Adam moves all weights alike, which would swing the attention through its matrices and
            # leave the few distance biases behind. Shards would then part too far to be averaged.
            changes.query[:] /= scale**2
            changes.value[:] /= scale
            changes.distance[:] *= scale
            self.weights -= change

    def _add_gradient(self, windows: Windows, slopes: Layers) -> None:
        weight = 1 / int(np.count_nonzero(windows.targets >= 0))
        for run in windows.runs():
            _ForwardPass(self, windows.take(run)).add_gradient(slopes, weight)


class _BufferPool:
    """Named arrays that one pass after another reuses, so that they stay in the CPU's cache.

    Each starts on a cache line. Those that NumPy allocates do not, and every row would span two.
    """

    def __init__(self, dtype: np.dtype):
        self._dtype, self._buffers = dtype, {}

    def __call__(self, name: str, shape: tuple[int, ...]) -> np.ndarray:
        size = math.prod(shape)
        if len(self._buffers.get(name, ())) < size:
            raw = np.empty(size + _CACHE_LINE, self._dtype)
            self._buffers[name] = raw[-raw.ctypes.data % _CACHE_LINE // raw.itemsize :]
        return self._buffers[name][:size].reshape(shape)


class _ForwardPass:
    """The activations of a run of windows, which last until the network's next pass.

    Arrays are shaped window by window, since BLAS multiplies small matrices without copying them.
    Softmaxes are left unnormalised, and their totals divide the narrower arrays beside them.
    """

    def __init__(self, network: Network, windows: Windows):
        self.network = network
        self.inputs = windows.inputs.astype(np.intp)
        shape = network.shape
        layers = network.layers
        room = network.room
        count = len(self.inputs)
        narrow = count, shape.stride, shape.width

        self.seen = _rows(layers.embedding, self.inputs, room, "seen")
        self.own = self.seen[:, -shape.stride :]
        self.keys = room("keys", self.seen.mT.shape)
        self.keys[:] = self.seen.mT
        self.queries = np.matmul(
            self.own, layers.query / network.log_base, room("queries", narrow)
        )
        self.attention = room("attention", (count, *network.mask.shape))
        np.matmul(self.queries, self.keys, self.attention)
        by_distance = np.exp(layers.distance).take(network.distances) * network.mask
        self.shares = self._widened(1 / self._exponentiate(self.attention, by_distance))
        self.gathered = np.matmul(self.attention, self.seen, room("gathered", narrow))
        self.gathered *= self.shares
        self.spare = np.matmul(self.gathered, layers.value, room("spare", narrow))
        self.spare += self.own
        unsorted = _flatten_to_2d(np.tanh(self.spare, self.spare))

        # From here on targets are sorted by branch, so that a branch's leaves take one product.
        targets = windows.targets.ravel()
        branch = np.maximum(targets, BOUNDARY_ID) // shape.branches
        self.order = branch.astype(np.min_scalar_type(shape.branches)).argsort(
            kind="stable"
        )
        targets = targets.take(self.order)
        branch = branch.take(self.order)
        self.in_text = targets >= 0
        self.right = branch, np.maximum(targets, BOUNDARY_ID) - branch * shape.branches
        bounds = branch.searchsorted(
            np.arange(shape.branches + 1, dtype=branch.dtype)
        ).tolist()
        self.branches = [
            (n, slice(a, b)) for n, (a, b) in enumerate(pairwise(bounds)) if a < b
        ]
        self.hidden = _rows(unsorted, self.order.reshape(count, -1), room, "hidden")
        # One unit is constant, which makes the first row of each output matrix its bias.
        self.hidden[..., 0] = 1

    def log_chances(self) -> np.ndarray:
        """The log probability of each target, in the `order` of their branches."""
        return self.in_text * sum(
            np.log(np.maximum(odds.take(right), 1 / _MAX_ODDS) / totals)
            for odds, right, totals in self._softmaxes()
        )

    def add_gradient(self, slopes: Layers, weight: float) -> None:
        """Add each target's gradient, times the weight. This uses up the activations."""
        shape = self.network.shape
        layers = self.network.layers
        room = self.network.room
        d_mixed = self._through_output(slopes, weight)
        slopes.value[:] += _summed_product(self.gathered, d_mixed)
        d_gathered = np.matmul(d_mixed, layers.value.T.copy(), self.spare)
        d_gathered *= self.shares
        self.gathered *= d_gathered
        d_scores = np.matmul(
            d_gathered, self.keys, room("logits", self.attention.shape)
        )
        d_scores -= (
            _row_sums(self.gathered).repeat(shape.window).reshape(d_scores.shape)
        )
        d_scores *= self.attention
        by_place = np.ones(len(d_scores), d_scores.dtype) @ d_scores.reshape(
            len(d_scores), -1
        )
        np.add.at(slopes.distance, self.network.distances.ravel(), by_place)

        d_seen = np.matmul(self.attention.mT, d_gathered, room("keys", self.seen.shape))
        d_queries = np.matmul(d_scores, self.seen, self.gathered)
        self.spare[:] = self.own
        slopes.query[:] += _summed_product(self.spare, d_queries)
        d_mixed += np.matmul(d_queries, layers.query.T.copy(), self.spare)
        self.queries *= self.network.log_base
        d_seen += np.matmul(d_scores.mT, self.queries, self.seen)
        d_seen[:, -shape.stride :] += d_mixed
        # `add.at` is fastest on a flat array, two numbers to a cell.
        pair = np.result_type(d_seen.dtype, np.complex64)
        cells = self.network.pair_numbers.take(self.inputs, axis=0)
        np.add.at(
            slopes.embedding.view(pair).ravel(),
            cells.ravel(),
            d_seen.view(pair).ravel(),
        )

    def _through_output(self, slopes: Layers, weight: float) -> np.ndarray:
        """Add to the output's slopes, and return those of what goes into the hidden units."""
        layers = self.network.layers
        room = self.network.room
        weights = self.in_text.astype(self.hidden.dtype) * weight
        d_hidden = room("d_hidden", self.hidden.shape)
        d_hidden.fill(0)
        levels = (layers.branch, slopes.branch), (layers.leaf, slopes.leaf)
        for (matrix, slope), (errors, right, totals) in zip(levels, self._softmaxes()):
            np.subtract.at(errors.ravel(), right, totals)
            shares = self._widened(weights / totals)
            self._add_products(
                np.multiply(self.hidden, shares, self.spare), errors, slope
            )
            self._multiply(errors, matrix.mT.copy(), self.spare)
            self.spare *= shares
            d_hidden += self.spare
        d_hidden *= np.subtract(1, np.square(self.hidden, self.hidden), self.hidden)
        source = np.empty(self.hidden.shape[:2], np.intp)
        source.ravel()[self.order] = np.arange(source.size)
        return _rows(_flatten_to_2d(d_hidden), source, room, "hidden")

    def _softmaxes(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For one level after the other: the odds, where the right ones are, and their totals."""
        layers = self.network.layers
        options = self.network.shape.branches
        odds = self.network.room("logits", (*self.hidden.shape[:2], options))
        starts = np.arange(0, odds.size, options)
        for matrix, right in zip((layers.branch, layers.leaf), self.right):
            self._multiply(self.hidden, matrix / self.network.log_base, odds)
            yield odds, starts + right, self._exponentiate(odds)

    def _exponentiate(
        self, logits: np.ndarray, factors: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Turn logits in the network's base into odds times the factors; return the rows' sums."""
        with np.errstate(over="ignore", invalid="ignore"):
            odds = self.network.power(logits, logits)
            if np.ndim(factors):
                odds *= factors
            totals = _row_sums(odds)
        if 1 / _MAX_ODDS <= totals.min() and totals.max() <= _MAX_ODDS:
            return totals
        return _row_sums(
            np.fmin(np.fmax(odds, factors / _MAX_ODDS), factors * _MAX_ODDS, odds)
        )

    def _multiply(
        self, values: np.ndarray, matrix: np.ndarray, out: np.ndarray
    ) -> None:
        """`values @ matrix`, with one matrix for all targets or one for each branch."""
        if matrix.ndim == 2:
            np.matmul(values, matrix, out)
            return
        values = _flatten_to_2d(values)
        out = _flatten_to_2d(out)
        for number, rows in self.branches:
            values[rows].dot(matrix[number], out[rows])

    def _add_products(
        self, left: np.ndarray, right: np.ndarray, slope: np.ndarray
    ) -> None:
        """Add `left.T @ right` to the slope of a matrix that `_multiply` takes."""
        if slope.ndim == 2:
            slope += _summed_product(left, right)
            return
        left = _flatten_to_2d(left)
        right = _flatten_to_2d(right)
        products = np.zeros_like(slope)
        for number, rows in self.branches:
            left[rows].T.dot(right[rows], products[number])
        slope += products

    def _widened(self, column: np.ndarray) -> np.ndarray:
        return column.repeat(self.network.shape.width).reshape(self.queries.shape)


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _rows(
    table: np.ndarray, at: np.ndarray, room: _BufferPool, name: str
) -> np.ndarray:
    """`table[at]` in the named room. Only without a check of bounds is it written there at once."""
    return table.take(at, 0, room(name, (*at.shape, table.shape[1])), "clip")


def _fastest_power() -> tuple[np.ufunc, float]:
    """An exponential and the logarithm of its base, which is 2 if this CPU has that vectorised."""
    builds = opt_func_info("^exp2$", "float32").get("exp2", {}).values()
    is_vectorised = any(not build["current"].startswith("baseline") for build in builds)
    return (np.exp2, math.log(2)) if is_vectorised else (np.exp, 1.0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums along the short last axis, which a matrix product finds far faster than `sum`."""
    return _flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)


def _summed_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """`left.T @ right` over all targets."""
    left, right, size = _flatten_to_2d(left), _flatten_to_2d(right), _BATCH_ROWS
    return sum(
        left[at : at + size].T @ right[at : at + size]
        for at in range(0, len(left), size)
    )
