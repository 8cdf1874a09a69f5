"""SuperMinHash signatures of sets of 64-bit hashes, many sets at a time.

Every element draws a random permutation of the signature's slots and visits one
slot a step, offering there the step's number plus a random fraction; a slot keeps
its smallest offer. As each element offers a different rank to every slot, the
slots of a signature are correlated in a way that lowers the estimate's variance
below that of independent hashes. Offers of later steps are larger than all of
earlier ones, so a set is done once all of its slots are taken: after one or two
steps for all but short texts.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.shingles import mix

_FRACTION = 40  # bits of the random fraction
_OPEN = np.int64(1) << np.int64(62)
_SLOT_BITS = np.uint64(24)


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` numbers for each set; equal numbers in a slot estimate similarity."""
    out = np.full(len(sets) * slots, _OPEN, np.int64)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for step in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((step + 1) * 0xA24BAED4963EE407 % (1 << 64)))
        offer = (draw >> _SLOT_BITS).astype(np.int64) + (np.int64(step) << np.int64(_FRACTION))
        pick = step + (((draw & np.uint64(0xFFFFFF)) * np.uint64(slots - step)) >> _SLOT_BITS).astype(np.int64)
        if step == 0:
            slot, first = pick, pick
        else:  # the next entry of the element's shuffled slots
            rows = np.arange(len(elements))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
                order[rows, first] = 0
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(out, owner * slots + slot, offer)
        short = (out.reshape(-1, slots) == _OPEN).any(axis=1)
        rest = short[owner]
        if not rest.all():
            elements, owner = elements[rest], owner[rest]
            if step == 0:
                first = first[rest]
            else:
                order = order[rest]
    return out.reshape(-1, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` slots; the band's number is part of it."""
    bands = signature.shape[1] // rows
    parts = signature[:, :bands * rows].astype(np.uint64).reshape(-1, bands, rows)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(rows):
        keys = mix(keys + parts[:, :, k])
    return keys.astype(np.int64)
