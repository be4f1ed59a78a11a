"""MinHash signatures of 64-bit hash sets, vectorised with numpy.

Runs inside executor tasks (through a pandas UDF); imports only numpy and
pandas so it can be shipped to executors by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def hash_params(n: int, seed: int = 20240101) -> tuple[np.ndarray, np.ndarray]:
    """``n`` odd multipliers and ``n`` offsets of multiply-add hash functions."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def signatures(hashes: pd.Series, a: np.ndarray, b: np.ndarray) -> pd.Series:
    """Per hash set, the minimum of ``a * h + b`` (mod 2**64) for each function."""
    out = []
    with np.errstate(over="ignore"):
        for h in hashes:
            if h is None or len(h) == 0:
                out.append(None)
                continue
            v = np.asarray(h, dtype=np.int64).astype(np.uint64)
            mixed = (a[:, None] * v[None, :] + b[:, None]) & _MASK
            out.append(mixed.min(axis=1).astype(np.int64))
    return pd.Series(out)
