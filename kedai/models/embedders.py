"""Pluggable embedding models.

An embedder is built on each executor from a picklable factory (any
zero-argument callable returning a client).  A client has ``name``, ``dim``
and ``embed(texts) -> list[{"index": i, "embedding": [...]}]``; replies may
come back in any order and are re-aligned by ``index``.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np

_TOKEN = re.compile(r"\w+", re.UNICODE)


class EmbeddingError(RuntimeError):
    """The embedding call failed or returned an unusable reply."""


class HashingEmbedder:
    """Offline stand-in model: signed feature hashing of lower-cased word tokens.

    Each token is bucketed by the first eight hex digits of its MD5 digest
    (the top bit of the next digit gives the sign); counts are L2-normalized.
    Identical texts always get identical vectors.  It exercises the data flow,
    not answer quality.
    """

    def __init__(self, dim: int = 64, name: str | None = None):
        self.dim = int(dim)
        self.name = name or f"hashing-{self.dim}"

    def __call__(self) -> "HashingEmbedder":
        return self

    def check(self) -> None:
        return None

    def vector(self, text: str) -> list[float]:
        v = np.zeros(self.dim, dtype=np.float64)
        for tok in _TOKEN.findall((text or "").lower()):
            digest = hashlib.md5(tok.encode("utf-8")).hexdigest()
            bucket = int(digest[:8], 16) % self.dim
            sign = 1.0 if int(digest[8], 16) < 8 else -1.0
            v[bucket] += sign
        norm = np.linalg.norm(v)
        if norm == 0:
            v[0] = 1.0
            norm = 1.0
        return (v / norm).astype(np.float32).tolist()

    def embed(self, texts: list[str]) -> list[dict]:
        return [{"index": i, "embedding": self.vector(t)} for i, t in enumerate(texts)]


def align_reply(reply, n_texts: int) -> list[list[float]]:
    """Vectors in input order; a reply without one vector per text is an error."""
    items = list(reply or [])
    if len(items) != n_texts:
        raise EmbeddingError(f"expected {n_texts} vectors, got {len(items)}")
    ordered = sorted(items, key=lambda d: int(d.get("index", 0) or 0))
    return [list(d["embedding"]) for d in ordered]
