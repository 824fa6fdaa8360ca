"""Static range asymmetric numeral system (rANS) over blocks of token ids.

All blocks of a segment share one frequency table and are coded side by side,
one numpy lane each. A block has its own state, word stream and checksum, so a
reader can start at any block and decode blocks in parallel.

States are 64-bit and lie in [2^32, 2^64); at most one 32-bit word moves in or
out per symbol.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_TOKENS = 1024
# Ids below this are counted in a table, larger ones by sorting.
TABLE_IDS = 1 << 22
_LOW = np.uint64(1 << 32)
_32 = np.uint64(32)


def frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Scale positive ``counts`` to frequencies of at least 1 that sum to at most 2^bits."""
    bits = max(12, int(len(counts)).bit_length() + 3)
    room = (1 << bits) - 1  # one slot stays free, so that no frequency reaches 2^bits
    freq = np.maximum(1, counts * (room / counts.sum())).astype(np.int64)
    excess = int(freq.sum()) - room
    for at in np.argsort(-freq, kind="stable"):
        if excess <= 0:
            break
        cut = min(excess, int(freq[at]) // 2)
        freq[at] -= cut
        excess -= cut
    return freq.astype(np.uint64), bits


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in order, each id's place among them, and their counts."""
    if ids.max() >= TABLE_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int64)
    places[symbols] = np.arange(len(symbols))
    return symbols, places[ids], counts[symbols]


def encode(ids: np.ndarray) -> dict:
    """Encode a non-empty array of unsigned 32-bit ids; the result holds all that ``decode`` needs."""
    symbols, index, counts = _counted(ids)
    freq, bits = frequencies(counts)
    base = np.cumsum(freq) - freq
    blocks = -(-len(ids) // BLOCK_TOKENS)
    lanes = np.full(blocks * BLOCK_TOKENS, counts.argmax(), np.int64)
    lanes[:len(ids)] = index
    lanes = np.ascontiguousarray(lanes.reshape(blocks, BLOCK_TOKENS).T)

    state = np.full(blocks, _LOW)
    words = np.zeros((BLOCK_TOKENS, blocks), np.uint32)
    moved = np.zeros((BLOCK_TOKENS, blocks), bool)
    scale, top = np.uint64(bits), np.uint64(64 - bits)
    for step in range(BLOCK_TOKENS - 1, -1, -1):
        f = freq[lanes[step]]
        full = state >= f << top
        words[step], moved[step] = state, full  # the low 32 bits
        state = np.where(full, state >> _32, state)
        whole = state // f
        state = (whole << scale) + (state - whole * f) + base[lanes[step]]
    return {"n_ids": len(ids), "bits": bits, "symbols": symbols.astype("<u4").tobytes(),
            "freqs": freq.astype("<u4").tobytes(), "states": state.astype("<u8").tobytes(),
            "block_words": moved.sum(0).astype("<u4").tobytes(),
            "words": words.T[moved.T].astype("<u4").tobytes(),
            "block_crc32": np.array([zlib.crc32(ids[i:i + BLOCK_TOKENS].astype("<u4").tobytes())
                                     for i in range(0, len(ids), BLOCK_TOKENS)], "<u4").tobytes()}


def decode(coded: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` to ``last`` (exclusive; all by default), checked against their checksums."""
    symbols, freq = np.frombuffer(coded["symbols"], "<u4"), np.frombuffer(coded["freqs"], "<u4").astype(np.uint64)
    base = np.cumsum(freq) - freq
    slots = np.zeros(1 << coded["bits"], np.int64)  # unused slots turn up only in damaged blocks
    slots[:int(freq.sum())] = np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    sizes = np.frombuffer(coded["block_words"], "<u4").astype(np.int64)
    at = (np.cumsum(sizes) - sizes)[first:last]
    state = np.frombuffer(coded["states"], "<u8")[first:last].astype(np.uint64)
    words = np.append(np.frombuffer(coded["words"], "<u4"), 0).astype(np.uint64)
    out = np.empty((BLOCK_TOKENS, len(state)), np.int32)
    scale, mask = np.uint64(coded["bits"]), np.uint64((1 << coded["bits"]) - 1)
    for step in range(BLOCK_TOKENS):
        slot = state & mask
        out[step] = found = slots[slot.astype(np.int64)]
        state = freq[found] * (state >> scale) + slot - base[found]
        low = state < _LOW
        state = np.where(low, state << _32 | words[np.minimum(at, len(words) - 1)], state)
        at += low
    ids = symbols[out.T.reshape(-1)][:coded["n_ids"] - first * BLOCK_TOKENS]
    sums = np.frombuffer(coded["block_crc32"], "<u4")[first:last]
    for block, expected in enumerate(sums):
        if zlib.crc32(ids[block * BLOCK_TOKENS:(block + 1) * BLOCK_TOKENS].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {first + block} is damaged: its ids do not match the stored checksum")
    return ids
