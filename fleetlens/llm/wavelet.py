"""A compressed wavelet matrix over integer ids: access, counting and search without unpacking.

Ids have Huffman codes, so frequent ids take few bits. The sequence is kept as bit planes, one for each place of
the codes. Going to the next plane, the ids with a 0 move to the front and those with a 1 behind them, each in
order. Codes are given out so that the ids whose code ends with a plane stand last after it; they take no part in
later planes. Counts of ones up to every 512th bit make the number of ones before any place (rank) quick to find,
and with it everything else.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Length of each id's Huffman code, for ascending counts; a single id gets one bit."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    # Merged pairs come out in ascending order too, so the two least are always at the heads of two lines.
    weights, parent, leaf, pair = counts.tolist(), [0] * (2 * n - 1), 0, n
    for new in range(n, 2 * n - 1):
        total = 0
        for _ in range(2):
            if leaf < n and (pair >= new or weights[leaf] <= weights[pair]):
                least, leaf = leaf, leaf + 1
            else:
                least, pair = pair, pair + 1
            total += weights[least]
            parent[least] = new
        weights.append(total)
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    return np.array(depth[:n], np.int64)


def _codes(leaves: np.ndarray) -> np.ndarray:
    """Codes of the ids in order, of which `leaves[i]` end with plane i; bit i of a code belongs to plane i."""
    open_codes, found = np.zeros(1, np.uint32), []
    for plane, ending in enumerate(leaves):
        nodes = np.concatenate([open_codes, open_codes | np.uint32(1 << plane)])
        found.append(nodes[len(nodes) - ending:])
        open_codes = nodes[:len(nodes) - ending]
    return np.concatenate(found) if found else open_codes[:0]


class WaveletMatrix:
    """The ids of a sequence as bit planes.

    `symbols` are the different ids in the order of their codes, with their `counts`; `leaves` says how many of
    them end with each plane. `planes` and `ones` hold all planes and their counts one after another.
    """

    FIELDS = ("symbols", "counts", "leaves", "zeros", "planes", "ones")

    def __init__(self, symbols: np.ndarray, counts: np.ndarray, leaves: np.ndarray, zeros: np.ndarray, planes: np.ndarray,
                 ones: np.ndarray):
        self.symbols, self.counts, self.leaves, self.zeros = symbols, counts, leaves, zeros
        self.ends = np.concatenate([[0], np.cumsum(leaves)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.sizes = int(self.before[-1]) - self.before[self.ends]  # ids in each plane, and after the last
        blocks = -(-self.sizes[:-1] // BLOCK)
        self.planes = np.split(planes, np.cumsum(blocks * (BLOCK // 8))[:-1]) if len(blocks) else []
        self.ones = np.split(ones, np.cumsum(blocks + 1)[:-1]) if len(blocks) else []
        self.codes, self.places = _codes(leaves), {int(s): i for i, s in enumerate(symbols)}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Wavelet matrix of unsigned ids."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        symbols = symbols[np.argsort(counts[symbols], kind="stable")]
        # Very rare ids count a little more, which keeps every code below 32 bits.
        lengths = _code_lengths(np.maximum(counts[symbols], len(ids) >> 20))
        order = np.argsort(lengths, kind="stable")
        symbols, leaves = symbols[order].astype(np.uint32), np.bincount(lengths)[1:]
        counts = counts[symbols]
        table = np.zeros(int(symbols.max(initial=0)) + 1, np.uint32)
        table[symbols] = _codes(leaves)
        codes, left, zeros, planes, ones = table[ids], len(ids), [], [], []
        for plane, end in enumerate(np.cumsum(leaves)):
            one = (codes & np.uint32(1 << plane)).view(np.int32) != 0
            bits = np.zeros(-(-len(codes) // BLOCK) * BLOCK // 8, np.uint8)
            packed = np.packbits(one, bitorder="little")
            bits[:len(packed)] = packed
            planes.append(bits)
            filled = np.bitwise_count(bits.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint32)
            ones.append(np.concatenate([[0], filled.cumsum()]).astype(np.uint32))
            front = np.compress(~one, codes)
            zeros.append(len(front))
            left = len(ids) - int(counts[:end].sum())
            codes = np.concatenate([front, np.compress(one, codes)])[:left]
        flat = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return cls(symbols, counts, leaves, np.array(zeros, np.int64), flat(planes, np.uint8), flat(ones, np.uint32))

    def arrays(self) -> dict[str, np.ndarray]:
        """What the constructor needs, to be stored."""
        flat = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return {"symbols": self.symbols, "counts": self.counts, "leaves": self.leaves, "zeros": self.zeros,
                "planes": flat(self.planes, np.uint8), "ones": flat(self.ones, np.uint32)}

    def _rank(self, plane: int, at: int) -> int:
        """Ones among the first `at` bits of a plane."""
        block, rest = divmod(at, BLOCK)
        if not rest:
            return int(self.ones[plane][block])
        part = self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8]
        return int(self.ones[plane][block]) + int(np.unpackbits(part, bitorder="little", count=rest).sum())

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) one or zero of a plane."""
        counts = self.ones[plane].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(counts, k, side="right")) - 1
        part = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(part == bit)[k - counts[block]])

    def __len__(self) -> int:
        return int(self.sizes[0])

    def __getitem__(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        plane = 0
        while True:
            before = self._rank(plane, at)
            at = int(self.zeros[plane]) + before if self._rank(plane, at + 1) > before else at - before
            plane += 1
            if at >= self.sizes[plane]:  # among the ids that end here, which stand in the order of their codes
                place = self.before[self.ends[plane - 1]] + at - self.sizes[plane]
                return int(self.symbols[np.searchsorted(self.before, place, side="right") - 1])

    def _range(self, value: int, end: int) -> tuple[int, int, int, int]:
        """Where the copies of `value` among the first `end` ids lie after its last plane; its code and length."""
        if value not in self.places:
            return 0, 0, 0, 0
        place = self.places[value]
        code, length = int(self.codes[place]), int(np.searchsorted(self.ends, place, side="right"))
        low, high = 0, end
        for plane in range(length):
            a, b, zeros = self._rank(plane, low), self._rank(plane, high), int(self.zeros[plane])
            low, high = (zeros + a, zeros + b) if code >> plane & 1 else (low - a, high - b)
        return low, high, code, length

    def count(self, value: int, end: int | None = None) -> int:
        """How often `value` occurs, among the first `end` ids if given."""
        low, high, _, _ = self._range(value, len(self) if end is None else end)
        return high - low

    def find(self, value: int, k: int = 0) -> int:
        """Place of the k-th occurrence (from 0) of `value`; -1 if there are fewer."""
        low, high, code, length = self._range(value, len(self))
        if not 0 <= k < high - low:
            return -1
        at = low + k
        for plane in reversed(range(length)):
            bit = code >> plane & 1
            at = self._select(plane, bit, at - int(self.zeros[plane]) if bit else at)
        return at

    def to_array(self) -> np.ndarray:
        """All ids in order, undoing the planes from the last to the first."""
        kind = np.uint16 if self.symbols.max(initial=0) < 1 << 16 else np.uint32
        symbols, ids = self.symbols.astype(kind), np.zeros(0, kind)
        for plane in reversed(range(len(self.planes))):
            ending = slice(self.ends[plane], self.ends[plane + 1])
            after = np.concatenate([ids, np.repeat(symbols[ending], self.counts[ending])])
            one = np.unpackbits(self.planes[plane], bitorder="little", count=int(self.sizes[plane])).view(bool)
            ids, zeros = np.empty_like(after), int(self.zeros[plane])
            ids[np.flatnonzero(~one)] = after[:zeros]
            ids[np.flatnonzero(one)] = after[zeros:]
        return ids
