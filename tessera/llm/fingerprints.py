"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every run of ``width`` bytes has a rolling hash; from each window of ``window`` hashes the
smallest is kept, the rightmost if several are equal, along with its place. Two texts that
share at least ``window + width - 1`` bytes in a row therefore share a kept hash, at the same
distance from the start of the shared run.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import Rolling, pieces

WIDTH = 8
#: Small, so that short texts keep several hashes, too, but wide enough for fingerprints to be
#: shorter than their texts. Texts that share 19 bytes in a row share a kept hash.
WINDOW = 12
#: Texts whose fingerprints are in memory at once.
ROWS = 1000


def window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` neighbouring keys, by doubling the span."""
    span = 1
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the kept hashes: each window's minimum, the rightmost of equal ones.

    A sequence shorter than the window counts as one window. Hashes are compared by their
    upper 32 bits.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 32) - 1)
    places = low - np.arange(len(hashes), dtype=np.uint64)
    keys = window_minima((hashes & ~low) | places, min(window, len(hashes)))
    return np.unique(low - (keys & low)).astype(np.int64)


def _of_texts(column: pa.Array, rolling: Rolling, width: int, window: int) -> list[str]:
    found = []
    for _, data, bounds in pieces(column):
        hashes = rolling.load(data).grams(width)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            if end - start >= width:
                own = hashes[start : end - width + 1]
            else:
                own = rolling.of(np.array([start]), np.array([end]))[: end - start]
            kept = winnow(own, window) if len(own) > 2 * window else np.arange(len(own))
            gaps = np.diff(kept, prepend=0).astype(np.uint64)
            found.append(b64encode(((own[kept] >> np.uint64(40) << np.uint64(8)) | gaps).astype(">u4").tobytes()).decode())
    return found


def kept_hashes(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a fingerprint, and their places in bytes."""
    packed = np.frombuffer(b64decode(fingerprint), ">u4")
    return packed >> 8, np.cumsum(packed & 255)


def _share(x: str | None, y: str | None) -> float:
    if x is None or y is None:
        return 0.0
    x, y = (kept_hashes(text)[0] for text in (x, y))
    values, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    counts = [np.bincount(places, minlength=len(values)) for places in (at[: len(x)], at[len(x) :])]
    return float(np.minimum(*counts).sum() / np.maximum(*counts).sum()) if len(values) else 1.0


def add_fingerprints(
    docs: DataFrame,
    columns: dict[str, str],
    width: int = WIDTH,
    window: int = WINDOW,
    near: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Replace text columns (the keys) by fingerprints (columns named by the values).

    A fingerprint is base64 text with four bytes for each kept hash, in order of place: three of
    the hash, and one for the distance from the place before, which is at most the window (up to
    255). Equal texts have equal fingerprints; ``kept_hashes`` reads them. A text of at most
    two windows keeps all its hashes. A text shorter than ``width`` has one, of all of it; an
    empty or null text has the empty fingerprint. ``near`` names columns for the likeness of two fingerprints each, which takes
    less memory here than in a step of its own.
    """
    if window > 255:
        raise ValueError("a window has at most 255 hashes")
    near = near or {}
    kept = [f for f in docs.schema if f.name not in columns and f.name not in columns.values()]

    def fingerprint(batches):
        rolling = Rolling()
        for batch in batches:
            for part in (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS)):
                out = part.select([f.name for f in kept])
                for text, name in columns.items():
                    out = out.append_column(name, pa.array(_of_texts(part.column(text), rolling, width, window), pa.string()))
                for name, (a, b) in near.items():
                    pairs = zip(out.column(a).to_pylist(), out.column(b).to_pylist())
                    out = out.append_column(name, pa.array([_share(x, y) for x, y in pairs], pa.float64()))
                yield out

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{c}` string" for c in columns.values()]
    fields += [f"`{c}` double" for c in near]
    return docs.select(*(F.col(f"`{f.name}`") for f in kept), *columns).mapInArrow(fingerprint, ", ".join(fields))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of kept hashes that two fingerprints have in common (Jaccard with repeats, 0 to 1).

    Two empty fingerprints are alike (1); a null one is like nothing (0).
    """

    @F.pandas_udf("double")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_share(x, y) for x, y in zip(left, right)], dtype="float64")

    return share(a, b)
