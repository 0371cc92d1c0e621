"""Simple-8b coding of token ids: as many ids as fit share one 64-bit word.

The top four bits of a word are its selector, which says how many ids follow and how wide each
is. Ids wider than all packed widths escape into a word of their own. Ids are coded in blocks of
1,024; a table of word offsets by block lets a reader start anywhere and decode all blocks at
once. A block's last word may be padded with zeros.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024
#: Ids per word and bits per id, by selector; the last selector is the escape.
LAYOUTS = ((30, 2), (12, 5), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
COUNTS = np.array([count for count, _ in LAYOUTS])
WIDTHS = np.array([width for _, width in LAYOUTS])
PADDING = int(COUNTS.max())


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned ids below 2**60; returns the 64-bit words and each block's first word's position."""
    blocks = -(-len(ids) // BLOCK_IDS)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    grid = np.zeros((blocks, BLOCK_IDS + PADDING), ids.dtype)
    lengths = np.minimum(len(ids) - np.arange(blocks) * BLOCK_IDS, BLOCK_IDS)
    grid[:, :BLOCK_IDS].flat[: len(ids)] = ids
    # The best selector at every position: the first whose width holds all the ids it covers.
    best = np.full(grid.shape, len(LAYOUTS) - 1, np.int8)
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, width = LAYOUTS[selector]
        wide = np.zeros((blocks, grid.shape[1] + 1), np.int16)
        np.cumsum(grid >> grid.dtype.type(width) != 0, axis=1, dtype=np.int16, out=wide[:, 1:])
        fits = wide[:, count:] == wide[:, :-count]
        best[:, : fits.shape[1]][fits] = selector
    rows = np.arange(blocks)
    at = np.zeros(blocks, np.int64)
    steps = []
    while len(rows):  # where the next word of every unfinished block starts
        steps.append(rows * grid.shape[1] + at)
        at = at + COUNTS[best[rows, at]]
        going = at < lengths[rows]
        rows, at = rows[going], at[going]
    places = np.sort(np.concatenate(steps))
    selectors, flat = best.ravel()[places], grid.ravel()
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        starts, coded = places[own], words[own]
        for slot in range(count):
            coded |= flat[starts + slot].astype(np.uint64) << np.uint64(width * slot)
        words[own] = coded
    sizes = np.bincount(places // grid.shape[1], minlength=blocks)
    return words, (np.cumsum(sizes) - sizes).astype(np.uint32)


def decode(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` ids that ``encode`` made the words and offsets from."""
    if not length:
        return np.empty(0, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    starts = ends - COUNTS[selectors]
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    places = starts - starts[offsets][block] + block * (BLOCK_IDS + PADDING)
    out = np.zeros(len(offsets) * (BLOCK_IDS + PADDING), np.uint64)
    for selector in np.unique(selectors):
        count, width = LAYOUTS[selector]
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << width) - 1)
        own_words, own_places = words[own], places[own]
        for slot in range(count):
            out[own_places + slot] = (own_words >> np.uint64(width * slot)) & mask
    return out.reshape(len(offsets), -1)[:, :BLOCK_IDS].ravel()[:length]
