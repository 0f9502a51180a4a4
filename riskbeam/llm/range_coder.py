"""Lossless compression of token ids by context mixing and range coding.

The ids are cut into blocks that are coded independently of each other: every
block starts from an empty model and carries its own checksum, so damage stays
inside a block and any block can be read alone.  Three models predict the next
id inside a block:

- order 2: the id that last followed the two previous ids,
- order 1: the id that last followed the previous id,
- order 0: how often each id has occurred so far.

The first two get a share of the probability that follows their recent success;
order 0 shares out the rest, with an escape for ids the block has not had yet.
One range-coder step then codes the id.  All blocks of a chunk advance in step,
one id at a time, so that each numpy operation works on every block at once.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
MAGIC = b"CMRC1\0\0\0"

_TOTAL_BITS, _SLOT_BITS, _TABLE_BITS = 16, 13, 11
_TOTAL, _SLOTS = 1 << _TOTAL_BITS, 1 << _SLOT_BITS
#: Order 0 is recounted after so many ids of a block.
_RECOUNTS = (16, 64, 256, 1024, 2048, 3072)
_U = np.uint64


class _Contexts:
    """What last followed each context, in every block, and in the two lowest bits how much it is trusted."""

    def __init__(self, blocks: int):
        self.cells = np.zeros(blocks << _TABLE_BITS, np.uint32)
        self.share = np.tile(np.array([0, 12000, 28000, 44000], np.int32), blocks)
        self.base = np.arange(blocks, dtype=np.int64) << _TABLE_BITS
        self.four = np.arange(blocks, dtype=np.int64) * 4

    def predict(self, key: np.ndarray):
        k = len(key)
        self.at = self.base[:k] + (key >> np.uint32(32 - _TABLE_BITS))
        cell = self.cells.take(self.at)
        self.seen, self.level = cell >> np.uint32(2), cell & np.uint32(3)
        self.own = self.four[:k] + self.level
        self.now = self.share.take(self.own)
        return self.seen, self.now

    def learn(self, ids: np.ndarray) -> None:
        hit = self.seen == ids
        self.share[self.own] = (self.now + ((hit * np.int32(_TOTAL - 1) - self.now) >> 5)) * (self.level > 0)
        level = np.where(hit, np.minimum(self.level + np.uint32(1), np.uint32(3)), self.level - np.uint32(1))
        fresh = ids << np.uint32(2) | np.uint32(1)
        self.cells[self.at] = np.where(hit | (self.level > 1), self.seen << np.uint32(2) | level, fresh)


class _Model:
    def __init__(self, blocks: int):
        self.one, self.two = _Contexts(blocks), _Contexts(blocks)
        self.last = np.zeros(blocks, np.uint32)
        self.before = np.zeros(blocks, np.uint32)

    def predict(self, k: int) -> None:
        """Guesses of both contexts and the probability each has, in 1/65536."""
        key = (self.last[:k] + np.uint32(1)) * np.uint32(0x9E3779B1)
        self.guess1, share1 = self.one.predict(key)
        self.guess2, share2 = self.two.predict((key ^ self.before[:k]) * np.uint32(0x85EBCA77))
        self.p2 = np.minimum(share2, _TOTAL - _SLOTS)
        p1 = np.where((self.guess1 == self.guess2) & (self.p2 > 0), 0, (share1 * ((_TOTAL - self.p2) >> 4)) >> 12)
        self.taken = np.minimum(self.p2 + p1, _TOTAL - _SLOTS)
        self.rest = _TOTAL - self.taken

    def learn(self, ids: np.ndarray) -> None:
        k = len(ids)
        self.one.learn(ids)
        self.two.learn(ids)
        self.before[:k] = self.last[:k]
        self.last[:k] = ids


def _slots(counts: np.ndarray, owner: np.ndarray, blocks: int, seen: int) -> tuple[np.ndarray, np.ndarray]:
    """Order-0 widths of the ids of all blocks and where each begins among its block's slots; the rest is the escape."""
    kinds = np.bincount(owner[counts > 0], minlength=blocks)
    width = np.where(counts > 0, 1 + counts * (_SLOTS - 1 - kinds[owner]) // max(seen, 1), 0)
    ends = np.cumsum(width)
    per_block = np.bincount(owner, weights=width, minlength=blocks).astype(np.int64)
    return width, ends - width - (np.cumsum(per_block) - per_block)[owner]


def _sizes(n: int) -> np.ndarray:
    """Ids of each block: as equal as possible, larger ones first."""
    blocks = -(-n // BLOCK_IDS)
    return np.full(blocks, n // max(blocks, 1)) + (np.arange(blocks) < n % max(blocks, 1))


def _grid(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    grid = np.zeros((int(sizes[0]), len(sizes)), np.uint32)
    block = np.repeat(np.arange(len(sizes)), sizes)
    grid[np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes), block] = ids
    return grid


class _Encoder:
    def __init__(self, blocks: int, steps: int):
        self.low = np.zeros(blocks, _U)
        self.range = np.full(blocks, 0xFFFFFFFFFFFFFFFF, _U)
        self.words = np.zeros((blocks, 4 * steps + 8), np.uint16)
        self.used = np.zeros(blocks, np.int64)

    def put(self, at, start: np.ndarray, size: np.ndarray) -> None:
        part = self.range[at] >> _U(_TOTAL_BITS)
        low = self.low[at] + part * start.astype(_U)
        wide = part * size.astype(_U)
        self.low[at], self.range[at] = low, wide
        at = np.arange(len(self.low))[at]
        while True:
            settled = (low ^ (low + wide)) < _U(1 << 48)
            due = np.flatnonzero(settled | (wide < _U(1 << 32)))
            if not len(due):
                return
            at, low, wide, settled = at[due], low[due], wide[due], settled[due]
            wide = np.where(settled, wide, (~low + _U(1)) & _U(0xFFFFFFFF))
            self.words[at, self.used[at]] = low >> _U(48)
            self.used[at] += 1
            low, wide = low << _U(16), wide << _U(16)
            self.low[at], self.range[at] = low, wide

    def finish(self) -> None:
        every = np.arange(len(self.low))
        for shift in (48, 32, 16, 0):
            self.words[every, self.used] = (self.low >> _U(shift)) & _U(0xFFFF)
            self.used += 1


class _Decoder:
    def __init__(self, words: np.ndarray, begins: np.ndarray):
        self.words = np.append(words, np.zeros(4, np.uint16)).astype(_U)
        self.at = begins + 4
        self.low = np.zeros(len(begins), _U)
        self.range = np.full(len(begins), 0xFFFFFFFFFFFFFFFF, _U)
        self.code = np.zeros(len(begins), _U)
        for j in range(4):
            self.code = self.code << _U(16) | self.words[begins + j]

    def target(self, at) -> np.ndarray:
        self.part = self.range[at] >> _U(_TOTAL_BITS)
        return np.minimum((self.code[at] - self.low[at]) // self.part, _U(_TOTAL - 1)).astype(np.int64)

    def take(self, at, start: np.ndarray, size: np.ndarray) -> None:
        low = self.low[at] + self.part * start.astype(_U)
        wide = self.part * size.astype(_U)
        self.low[at], self.range[at] = low, wide
        at = np.arange(len(self.low))[at]
        while True:
            settled = (low ^ (low + wide)) < _U(1 << 48)
            due = np.flatnonzero(settled | (wide < _U(1 << 32)))
            if not len(due):
                return
            at, low, wide, settled = at[due], low[due], wide[due], settled[due]
            wide = np.where(settled, wide, (~low + _U(1)) & _U(0xFFFFFFFF))
            self.code[at] = self.code[at] << _U(16) | self.words[np.minimum(self.at[at], len(self.words) - 1)]
            self.at[at] += 1
            low, wide = low << _U(16), wide << _U(16)
            self.low[at], self.range[at] = low, wide


def _parts(top: int) -> list[int]:
    """Shifts of the 16-bit parts in which an escaped id is written, when none is above ``top``."""
    return [16, 0] if top >> 16 else [0]


def encode(ids: np.ndarray) -> bytes:
    """Code ids below 2**30; no ids give a chunk without blocks."""
    ids = np.ascontiguousarray(ids, np.uint32)
    top = int(ids.max()) if len(ids) else 0
    if top >= 1 << 30:
        raise ValueError("ids must be below 2**30")
    sizes = _sizes(len(ids))
    blocks = len(sizes)
    if not blocks:
        return MAGIC + struct.pack("<III", 0, 0, 0)
    grid = _grid(ids, sizes)
    steps = len(grid)
    kinds, kind = np.unique(grid.T.astype(_U) | (np.arange(blocks, dtype=_U) << _U(32))[:, None], return_inverse=True)
    kind, owner = np.ascontiguousarray(kind.reshape(blocks, steps).T), (kinds >> _U(32)).astype(np.int64)
    model, coder, one = _Model(blocks), _Encoder(blocks, steps), np.ones(blocks, np.int64)
    width = begin = np.zeros(len(kinds), np.int64)
    used = np.zeros(blocks, np.int64)
    for t in range(steps):
        k = blocks if t < sizes[-1] else int((sizes > t).sum())
        if t in _RECOUNTS:
            width, begin = _slots(np.bincount(kind[:t].ravel(), minlength=len(kinds)), owner, blocks, t)
            used = np.bincount(owner, weights=width, minlength=blocks).astype(np.int64)
        now, own = grid[t, :k], kind[t, :k]
        model.predict(k)
        slot, wide = begin[own], width[own]
        fresh = wide == 0
        slot, wide = np.where(fresh, used[:k], slot), np.where(fresh, _SLOTS - used[:k], wide)
        start = model.taken + (slot * model.rest >> _SLOT_BITS)
        size = model.taken + ((slot + wide) * model.rest >> _SLOT_BITS) - start
        first = (now == model.guess1) & (model.taken > model.p2)
        second = (now == model.guess2) & (model.p2 > 0)
        start = np.where(second, 0, np.where(first, model.p2, start))
        size = np.where(second, model.p2, np.where(first, model.taken - model.p2, size))
        coder.put(slice(0, k), start, size)
        escaped = np.flatnonzero(fresh & ~first & ~second)
        if len(escaped):
            for shift in _parts(top):
                coder.put(escaped, now[escaped] >> np.uint32(shift) & np.uint32(0xFFFF), one[: len(escaped)])
        model.learn(now)
    coder.finish()
    ends = np.cumsum(sizes)
    sums = [zlib.crc32(ids[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends, sizes)]
    body = coder.words[np.arange(coder.words.shape[1]) < coder.used[:, None]].astype("<u2").tobytes()
    head = np.array([coder.used, sums], "<u4").tobytes()
    return MAGIC + struct.pack("<III", len(ids), blocks, top) + head + body


def decode(data: bytes) -> np.ndarray:
    """The ids of a chunk; raises ValueError if a block does not match its checksum."""
    if data[:8] != MAGIC:
        raise ValueError("not a chunk of token ids")
    n, blocks, top = struct.unpack_from("<III", data, 8)
    if not blocks:
        return np.zeros(0, np.uint32)
    used, sums = np.frombuffer(data, "<u4", 2 * blocks, 20).reshape(2, blocks).astype(np.int64)
    words = np.frombuffer(data, "<u2", offset=20 + 8 * blocks)
    if len(words) != used.sum():
        raise ValueError("a chunk of token ids is cut off")
    sizes = _sizes(n)
    steps = int(sizes[0])
    grid = np.zeros((steps, blocks), np.uint32)
    model, coder, one = _Model(blocks), _Decoder(words, np.cumsum(used) - used), np.ones(blocks, np.int64)
    ids0 = width = begin = np.zeros(1, np.int64)
    table = np.zeros(blocks << _SLOT_BITS, np.int32)
    lane = np.arange(blocks, dtype=np.int64) << _SLOT_BITS
    filled = np.zeros(blocks, np.int64)
    for t in range(steps):
        k = blocks if t < sizes[-1] else int((sizes > t).sum())
        if t in _RECOUNTS:
            keys, counts = np.unique(grid[:t].T.astype(_U) | (np.arange(blocks, dtype=_U) << _U(32))[:, None], return_counts=True)
            owner = (keys >> _U(32)).astype(np.int64)
            width, begin = _slots(counts, owner, blocks, t)
            ids0 = (keys & _U(0xFFFFFFFF)).astype(np.uint32)
            filled = np.bincount(owner, weights=width, minlength=blocks).astype(np.int64)
            spots = np.arange(width.sum()) + np.repeat(lane[owner] + begin - (np.cumsum(width) - width), width)
            table[spots] = np.repeat(np.arange(len(keys), dtype=np.int32), width)
        model.predict(k)
        value = coder.target(slice(0, k))
        slot = (((np.maximum(value - model.taken, 0) + 1 << _SLOT_BITS) - 1) / model.rest).astype(np.int64)
        fresh = slot >= filled[:k]
        own = np.where(fresh, 0, table[lane[:k] + slot])
        at, wide = np.where(fresh, filled[:k], begin[own]), np.where(fresh, _SLOTS - filled[:k], width[own])
        start = model.taken + (at * model.rest >> _SLOT_BITS)
        size = model.taken + ((at + wide) * model.rest >> _SLOT_BITS) - start
        second, first = value < model.p2, value < model.taken
        start = np.where(second, 0, np.where(first, model.p2, start))
        size = np.where(second, model.p2, np.where(first, model.taken - model.p2, size))
        coder.take(slice(0, k), start, size)
        now = np.where(second, model.guess2, np.where(first, model.guess1, ids0[own])).astype(np.uint32)
        escaped = np.flatnonzero(fresh & ~first)
        if len(escaped):
            whole = np.zeros(len(escaped), np.int64)
            for _ in _parts(top):
                half = coder.target(escaped)
                coder.take(escaped, half, one[: len(escaped)])
                whole = whole << 16 | half
            now[escaped] = whole
        model.learn(now)
        grid[t, :k] = now
    block = np.repeat(np.arange(blocks), sizes)
    ids = grid[np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes), block]
    for k, (e, size) in enumerate(zip(np.cumsum(sizes), sizes)):
        if zlib.crc32(ids[e - size : e].astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} of a chunk of token ids does not match its checksum")
    return ids
