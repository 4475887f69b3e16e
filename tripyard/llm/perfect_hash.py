"""A minimal perfect hash: each of n known keys has a slot of its own from 0 to n - 1."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Values of known keys, found by one hash and a comparison with the key in that slot.

    The hash gives a key's bucket.  A bucket of several keys keeps a mask that,
    mixed into their hashes, puts each of them into a free slot.  A key alone in
    its bucket takes any slot left over, kept as a negative number.
    """

    def __init__(self, values: dict[bytes, int]):
        size = len(values)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in values:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        self.masks = [0] * size
        self.keys: list[bytes | None] = [None] * size
        self.values = [0] * size
        for at in sorted(range(size), key=lambda b: -len(buckets[b])):
            if len(buckets[at]) < 2:
                break
            self.masks[at], slots = self._free_slots(buckets[at])
            for key, slot in zip(buckets[at], slots):
                self.keys[slot], self.values[slot] = key, values[key]
        free = (slot for slot in range(size) if self.keys[slot] is None)
        # The slots are listed before any is taken, since taking one changes what is free.
        for (at, key), slot in zip([(at, b[0]) for at, b in enumerate(buckets) if len(b) == 1], list(free)):
            self.masks[at], self.keys[slot], self.values[slot] = -slot - 1, key, values[key]

    def _free_slots(self, keys: Sequence[bytes]) -> tuple[int, list[int]]:
        hashes = [xxh3_64_intdigest(key) for key in keys]
        for turn in count():
            mask = xxh3_64_intdigest(b"%d" % turn)
            slots = [(h ^ mask) % len(self.keys) for h in hashes]
            if len(set(slots)) == len(slots) and all(self.keys[slot] is None for slot in slots):
                return mask, slots

    def get(self, key: bytes) -> int | None:
        """The key's value, or None for a key it wasn't built with."""
        keys = self.keys
        if not keys:
            return None
        digest = xxh3_64_intdigest(key)
        mask = self.masks[digest % len(keys)]
        slot = -mask - 1 if mask < 0 else (digest ^ mask) % len(keys)
        return self.values[slot] if keys[slot] == key else None
