"""Adaptive range coding of token ids, with all blocks of a batch coded side by side.

Each block starts from an empty model.  The model predicts the next id three ways: the id that last followed the two
ids before it, the one that last followed the id before it, and the frequencies of groups of 256 ids so far.  The three are
mixed by how often the first two were right of late, and the mixture drives an arithmetic coder.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
LARGEST_ID = (1 << 16) - 1
GROUPS = 256
RENEW, RENEW_SHARES = 128, 16
SLOTS = 1024
GROUP_TOTAL, WIDTH_BITS, SHARE_BITS, SHARES = 2048, 12, 19, 32
TOTAL_BITS = 24
WORD = np.uint64(32)
FULL = np.uint64(0xFFFFFFFF)


class MixedModel:
    """The state of the predictions in every block.  Coder and decoder keep the same one."""

    def __init__(self, blocks: int):
        self.first_group, self.first_slot = np.arange(blocks) * GROUPS, np.arange(blocks) * SLOTS
        self.first_place = np.arange(blocks) * GROUP_TOTAL
        self.counts = np.zeros(blocks * GROUPS, dtype=np.int32)
        self.after_one = np.zeros(blocks * SLOTS, dtype=np.uint16)
        self.after_two = np.zeros(blocks * SLOTS, dtype=np.uint16)
        self.last, self.before = np.zeros(blocks, dtype=np.int32), np.zeros(blocks, dtype=np.int32)
        self.right, self.recent = np.zeros((2, blocks)), np.zeros((2, blocks), dtype=np.int32)
        self.guess = np.zeros((2, blocks), dtype=np.int32)
        self.seen = 0

    def predict(self) -> None:
        """Set the two predicted ids and, now and then, the shares of the three predictions and the group frequencies."""
        if self.seen % RENEW == 0:
            width = 1 + self.counts.reshape(-1, GROUPS) * (GROUP_TOTAL - GROUPS) // max(1, self.seen)
            width[:, -1] += GROUP_TOTAL - width.sum(axis=1)
            # Start and width of a group share one number, so that both cost one lookup.
            self.groups = ((np.cumsum(width, axis=1) - width) << WIDTH_BITS | width).astype(np.int32).ravel()
            self.width, self.group_at = width.ravel(), None
        if self.seen % RENEW_SHARES == 0:
            self.right += (self.recent / RENEW_SHARES - self.right) / 2
            self.recent[:] = 0
            shares = 1 + (self.right * 14).astype(np.int32)
            self.share_rest, self.shares = SHARES - shares[0] - shares[1], shares << SHARE_BITS
        self.slot_one = self.first_slot + (self.last & (SLOTS - 1))
        self.slot_two = self.first_slot + ((self.last * 5 + self.before * 3) & (SLOTS - 1))
        self.guess[0] = self.after_one.take(self.slot_one)
        self.guess[1] = self.after_two.take(self.slot_two)

    def general(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids start, and how wide they are, by group frequency alone."""
        group = self.groups.take(self.first_group + (ids >> 8))
        width = group & ((1 << WIDTH_BITS) - 1)
        return self.share_rest * ((group >> WIDTH_BITS << 8) + (ids & 255) * width), self.share_rest * width

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, width = self.general(ids)
        self.hits = self.guess == ids
        below, own = self.shares * (self.guess < ids), self.shares * self.hits
        return start + below[0] + below[1], width + own[0] + own[1]

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        if self.group_at is None:
            self.group_at = np.repeat(np.tile(np.arange(GROUPS, dtype=np.uint8), len(self.first_group)), self.width)
        start, width = self.general(self.guess)
        # Where a predicted id's interval starts, the other one's share included if that comes before it.
        start += self.shares[::-1] * (self.guess[::-1] < self.guess)
        past, width = value - start, width + self.shares + self.shares[::-1] * (self.guess[0] == self.guess[1])
        hit, beyond = (past >= 0) & (past < width), past >= width
        rest = value - self.shares[0] * beyond[0] - self.shares[1] * beyond[1]
        rest = (np.maximum(rest, 0) / self.share_rest).astype(np.int32)
        number = self.group_at.take(self.first_place + np.minimum(rest >> 8, GROUP_TOTAL - 1)).astype(np.int32)
        group = self.groups.take(self.first_group + number)
        inside = (rest - (group >> WIDTH_BITS << 8)) / (group & ((1 << WIDTH_BITS) - 1))
        ids = (number << 8) + inside.astype(np.int32)
        return np.where(hit[0], self.guess[0], np.where(hit[1], self.guess[1], ids))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that :meth:`interval` was last asked for."""
        self.counts[self.first_group + (ids >> 8)] += 1
        self.recent += self.hits
        self.after_one[self.slot_one] = self.after_two[self.slot_two] = ids
        self.before, self.last = self.last, ids
        self.seen += 1


def encode(ids: np.ndarray) -> bytes:
    """Ids from 0 to 65,535 as one frame: number of ids, then size and checksum of each block, then the blocks."""
    if not len(ids):
        return np.zeros(1, dtype="<u8").tobytes()
    if ids.max() > LARGEST_ID:
        raise ValueError(f"ids over {LARGEST_ID} can't be coded")
    steps = min(BLOCK_IDS, len(ids))
    blocks = -(-len(ids) // steps)
    table = np.zeros(blocks * steps, dtype=np.int32)
    table[:len(ids)] = ids
    table = table.reshape(blocks, steps)
    model, lane = MixedModel(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 2**64 - 1, dtype=np.uint64)
    words, size = np.zeros((steps * TOTAL_BITS // 32 + 4, blocks), dtype=np.uint64), np.zeros(blocks, dtype=np.int64)
    for step in range(steps):
        now = np.ascontiguousarray(table[:, step])
        model.predict()
        start, width = model.interval(now)
        unit = span >> np.uint64(TOTAL_BITS)
        moved = low + start.astype(np.uint64) * unit
        carry = np.flatnonzero(moved < low)
        words[size[carry] - 1, carry] += np.uint64(1)
        low, span = moved, width.astype(np.uint64) * unit
        full = lane[span <= FULL]
        words[size[full], full] = low[full] >> WORD
        size[full] += 1
        low[full] <<= WORD
        span[full] <<= WORD
        model.learn(now)
    for _ in range(2):
        words[size, lane] = low >> WORD
        size += 1
        low <<= WORD
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> WORD
    words = (words & FULL).astype("<u4")
    sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in table]
    head = np.array([len(ids)], dtype="<u8").tobytes() + np.array([size, sums], dtype="<u4").tobytes()
    return head + b"".join(words[:n, k].tobytes() for k, n in enumerate(size.tolist()))


def decode(frame: bytes) -> np.ndarray:
    """The ids of a frame.  Raises ValueError if a block doesn't match its checksum."""
    count = int(np.frombuffer(frame, dtype="<u8", count=1)[0])
    if not count:
        return np.zeros(0, dtype=np.uint32)
    steps = min(BLOCK_IDS, count)
    blocks = -(-count // steps)
    size, sums = np.frombuffer(frame, dtype="<u4", count=2 * blocks, offset=8).reshape(2, blocks).astype(np.int64)
    words = np.concatenate([np.frombuffer(frame, dtype="<u4", offset=8 + 8 * blocks), np.zeros(2, dtype="<u4")]).astype(np.uint64)
    at = np.cumsum(size) - size
    if at[-1] + size[-1] + 2 != len(words):
        raise ValueError("the frame has a wrong length")
    table, model = np.zeros((blocks, steps), dtype="<u4"), MixedModel(blocks)
    value, span = (words[at] << WORD) | words[at + 1], np.full(blocks, 2**64 - 1, dtype=np.uint64)
    at = at + 2
    for step in range(steps):
        model.predict()
        unit = span >> np.uint64(TOTAL_BITS)
        ids = model.find(np.minimum(value // unit, (1 << TOTAL_BITS) - 1).astype(np.int32)) & LARGEST_ID
        start, width = model.interval(ids)
        value, span = value - start.astype(np.uint64) * unit, width.astype(np.uint64) * unit
        empty = np.flatnonzero(span <= FULL)
        value[empty] = (value[empty] << WORD) | words[np.minimum(at[empty], len(words) - 1)]
        span[empty] <<= WORD
        at[empty] += 1
        model.learn(ids)
        table[:, step] = ids
    wrong = [k for k, row in enumerate(table) if zlib.crc32(row.tobytes()) != sums[k]]
    if wrong:
        raise ValueError(f"blocks {wrong[:5]} don't match their checksums")
    return table.ravel()[:count]
