"""Adaptive context-mixing range coder for token ids, run on many lanes at once.

A block of ids is cut into lanes, which are coded side by side and share one model.
The model predicts the next id from the last two ids (order 2) and from the last one
(order 1), and keeps the frequency of every id (order 0). How often each prediction
has held, given how sure both are, sets the weights by which the three are mixed:
a choice between them is coded first and, if both predictions fail, the id by its
frequency. Every block starts from an empty model, so blocks are read independently.
"""

from __future__ import annotations

import numpy as np

LANE_STEPS = 256
MAX_LANES = 8192
BLOCK_IDS = LANE_STEPS * MAX_LANES
#: Slots of the order-2 table, and the highest degree of trust in a prediction.
SLOTS, TRUST = 1 << 16, 7
#: Bits of the sums of the weights and of the order-0 frequencies.
WEIGHT_BITS, FREQUENCY_BITS = 12, 17
#: A lane's span has at most 48 bits; it gives off a 16-bit digit when it has 32 or less.
SPAN, SHORT, DIGIT = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


class Model:
    """What both sides know after each step; ``vocabulary`` is one more than the largest id.

    A table entry holds a predicted id and, in its last three bits, the trust in it.
    """

    def __init__(self, lanes: int, vocabulary: int):
        if vocabulary > 3 << FREQUENCY_BITS - 2:
            raise ValueError(f"ids up to {vocabulary - 1} are beyond the coder's range")
        self.tables = [np.zeros(SLOTS, np.int64), np.zeros(vocabulary, np.int64)]
        self.weights = np.tile(np.array([1, 1, 2], np.int64), ((TRUST + 1) ** 2, 1))
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.counts, self.missed, self.steps = np.zeros(vocabulary, np.int64), [], 0
        self.weigh()
        self.refresh()

    def refresh(self) -> None:
        """Bring the order-0 frequencies up to date; each id keeps one at least."""
        if self.missed:
            self.counts += np.bincount(np.concatenate(self.missed), minlength=len(self.counts))
            self.missed = []
        share = (1 << FREQUENCY_BITS) - len(self.counts)
        frequency = 1 + self.counts * share // max(1, self.counts.sum())
        self.below = (np.cumsum(frequency) - frequency).astype(np.uint64)
        self.frequency = frequency.astype(np.uint64)

    def weigh(self) -> None:
        """Scale the weights of order 2, order 1 and neither to a sum of 2 ** WEIGHT_BITS."""
        share = (1 << WEIGHT_BITS) - 3
        size = 1 + self.weights * share // self.weights.sum(axis=1, keepdims=True)
        size[:, 2] += (1 << WEIGHT_BITS) - size.sum(axis=1)
        self.size = size.astype(np.uint64).ravel()
        self.start = (np.cumsum(size, axis=1) - size).astype(np.uint64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The order-2 and order-1 guesses; ``row`` tells how far both are trusted."""
        mixed = self.before * 0x9E3779B1 + self.last * 0x85EBCA6B
        self.slots = (mixed ^ mixed >> 17) & SLOTS - 1, self.last
        self.entries = [table.take(slot) for table, slot in zip(self.tables, self.slots)]
        self.row = (self.entries[0] & TRUST) * (TRUST + 1) + (self.entries[1] & TRUST)
        return self.entries[0] >> 3, self.entries[1] >> 3

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        for table, slot, entry in zip(self.tables, self.slots, self.entries):
            trust = entry & TRUST
            doubted = np.where(trust > 0, entry - (trust + 1 >> 1), ids << 3)
            table[slot] = np.where(entry >> 3 == ids, entry + (trust < TRUST), doubted)
        self.weights += np.bincount(self.row * 3 + choice, minlength=self.weights.size).reshape(-1, 3)
        self.missed.append(ids[choice == 2])
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps % 32 == 0 or self.steps & (self.steps - 1) == 0:
            self.refresh()
            self.weigh()


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(vocabulary, digits of each lane, all digits) for up to ``BLOCK_IDS`` ids."""
    lanes = max(1, -(-len(ids) // LANE_STEPS))
    grid = np.zeros(lanes * LANE_STEPS, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE_STEPS).T)
    vocabulary = int(grid.max()) + 1
    model = Model(lanes, vocabulary)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, SPAN)
    digits, used = np.zeros((3 * LANE_STEPS + 8, lanes), np.uint32), np.zeros(lanes, np.int64)

    def emit(lanes: np.ndarray) -> None:
        old, place = low[lanes], used[lanes]
        digits[place, lanes] = old >> np.uint64(32)
        low[lanes] = (old & SHORT - np.uint64(1)) << DIGIT
        span[lanes] <<= DIGIT
        used[lanes] = place + 1

    for step in grid:
        second, first = model.predict()
        choice = np.where(step == second, 0, 2 - (step == first))
        cell = model.row * 3 + choice
        span >>= np.uint64(WEIGHT_BITS)
        low += span * model.start.take(cell)
        span *= model.size.take(cell)
        missed = np.flatnonzero(choice == 2)
        ids_missed, unit = step[missed], span[missed] >> np.uint64(FREQUENCY_BITS)
        low[missed] += unit * model.below.take(ids_missed)
        span[missed] = unit * model.frequency.take(ids_missed)
        while len(short := np.flatnonzero(span < SHORT)):
            emit(short)
        model.learn(step, choice)
    for _ in range(3):
        emit(np.arange(lanes))
    for place in range(len(digits) - 1, 0, -1):  # carries
        digits[place - 1] += digits[place] >> 16
    held = np.arange(len(digits)) < used[:, None]
    return vocabulary, used, (digits.T[held] & 0xFFFF).astype("<u2")


def expand(count: int, vocabulary: int, used: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """The ``count`` ids that ``compress`` turned into these digits."""
    lanes = len(used)
    model = Model(lanes, vocabulary)
    place = np.cumsum(used) - used
    digits = np.r_[digits, np.zeros(8, "<u2")].astype(np.uint64)
    rest = digits[place] << np.uint64(32) | digits[place + 1] << DIGIT | digits[place + 2]
    place += 3
    span = np.full(lanes, SPAN)
    grid = np.zeros((LANE_STEPS, lanes), np.int64)
    owner = refreshed = None
    for step in grid:
        if refreshed is not model.below:  # the id that owns each value below the frequencies' sum
            refreshed = model.below
            owner = np.repeat(np.arange(vocabulary), model.frequency.astype(np.int64))
        second, first = model.predict()
        span >>= np.uint64(WEIGHT_BITS)
        from_one, from_two = (model.start[:, k].take(model.row) for k in (1, 2))
        choice = (rest >= span * from_one).astype(np.int64) + (rest >= span * from_two)
        cell = model.row * 3 + choice
        rest -= span * model.start.take(cell)
        span *= model.size.take(cell)
        step[:] = np.where(choice == 0, second, first)
        missed = np.flatnonzero(choice == 2)
        unit, left = span[missed] >> np.uint64(FREQUENCY_BITS), rest[missed]
        found = owner.take((left // unit).astype(np.int64))
        step[missed] = found
        rest[missed] = left - unit * model.below.take(found)
        span[missed] = unit * model.frequency.take(found)
        while len(short := np.flatnonzero(span < SHORT)):
            at = place[short]
            rest[short] = rest[short] << DIGIT | digits.take(at, mode="clip")
            span[short] <<= DIGIT
            place[short] = at + 1
        model.learn(step, choice)
    return grid.T.reshape(-1)[:count]
