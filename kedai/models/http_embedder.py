"""Embeddings from a hosted service that takes and returns JSON.

    factory = HttpEmbedder("https://models.example/v1/embeddings", "the-model", os.environ["EMBEDDING_KEY"])
    embed_passages(documents, factory)

Calls of at most 32 texts, retries and waits between them are left to the
operators that use the client.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable

from kedai.models.embedders import EmbeddingError

Post = Callable[[str, dict[str, str], bytes, float], bytes]


def post(url: str, headers: dict[str, str], body: bytes, timeout_s: float) -> bytes:
    """The body of the reply.  A call that takes longer than ``timeout_s`` in all ends with an error."""
    until = time.monotonic() + timeout_s
    parts = []
    with urllib.request.urlopen(urllib.request.Request(url, body, headers), timeout=timeout_s) as reply:
        while part := reply.read1(1 << 16):
            parts.append(part)
            if time.monotonic() > until:
                raise TimeoutError(f"no complete reply within {timeout_s} s")
    return b"".join(parts)


class HttpEmbedder:
    """A client and its own factory.  ``send`` makes the call, so that other transports can take its place."""

    def __init__(self, url: str, model: str, key: str | None, dim: int | None = None,
                 timeout_s: float = 30.0, send: Post = post):
        self.url, self.name, self.key = url, model, key
        self.dim, self.timeout_s, self.send = dim, timeout_s, send

    def __call__(self) -> HttpEmbedder:
        return self

    def check(self) -> None:
        """Fail before the first call if there is no key."""
        if not (self.key or "").strip():
            raise EmbeddingError("the embedding service needs a key")

    def embed(self, texts: list[str]) -> list[dict]:
        headers = {"Authorization": f"Bearer {self.key}", "Content-Type": "application/json"}
        body = json.dumps({"model": self.name, "input": texts}).encode()
        data = json.loads(self.send(self.url, headers, body, self.timeout_s)).get("data")
        if data is None or sorted(item["index"] for item in data) != list(range(len(texts))):
            raise EmbeddingError(f"the reply does not hold one vector for each of {len(texts)} texts")
        return data


def text_measures(url: str, headers: dict[str, str], body: bytes, timeout_s: float) -> bytes:
    """Stands in for the service without a network: a text's numbers of characters, blanks and line feeds.

    Its reply lists the texts in reverse order, as a service may.
    """
    texts = json.loads(body)["input"]
    data = [{"index": i, "embedding": [len(t), t.count(" "), t.count("\n")]} for i, t in enumerate(texts)]
    return json.dumps({"data": data[::-1]}).encode()
