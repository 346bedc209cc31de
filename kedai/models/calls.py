"""Batching and retry around model calls, shared by the Spark operators."""

from __future__ import annotations

import time

from kedai.models.embedders import align_reply
from kedai.models.generators import ModelAPIError, RateLimitError


def backoff_delays(attempts: int, base: float) -> list[float]:
    """Waits between attempts: base, 2*base, 4*base, ... (2 s then 4 s by default)."""
    return [base * (2 ** i) for i in range(max(0, attempts - 1))]


def embed_batches(client, texts: list[str], batch_size: int = 32, attempts: int = 3,
                  base_delay: float = 2.0, sleep=time.sleep) -> list[list[float]]:
    """Embed texts in calls of at most ``batch_size``; retry any error, raise on the last.

    No text means no call.
    """
    out: list[list[float]] = []
    delays = backoff_delays(attempts, base_delay)
    for start in range(0, len(texts), batch_size):
        chunk = texts[start:start + batch_size]
        for attempt in range(attempts):
            try:
                out.extend(align_reply(client.embed(chunk), len(chunk)))
                break
            except Exception:
                if attempt == attempts - 1:
                    raise
                sleep(delays[attempt])
    return out


def generate_with_retry(client, messages, settings, sleep=time.sleep, **kwargs):
    """(answer, error_kind, attempts); the last failure gives a reply text, not an error."""
    attempts = settings.max_attempts
    delays = backoff_delays(attempts, settings.retry_base_delay_s)
    kind = None
    for attempt in range(attempts):
        try:
            return client.generate(messages, **kwargs), None, attempt + 1
        except RateLimitError:
            kind = "rate_limit"
        except ModelAPIError:
            kind = "api_error"
        except Exception:
            kind = "other"
        if attempt < attempts - 1:
            sleep(delays[attempt])
    reply = {"rate_limit": settings.rate_limit_reply, "api_error": settings.api_error_reply}.get(
        kind, settings.other_error_reply)
    return reply, kind, attempts
