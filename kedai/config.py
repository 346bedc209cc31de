"""Configuration for the retrieval and answering jobs.

Everything that is wording, a limit or a pattern lives here, in one frozen
object, so that the operators stay generic and a deployment can swap values
without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Raw corpus column -> clean field name, in the order the fields are rendered.
CORPUS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("kota", "location"),
    ("akun_instagram", "source"),
    ("kategori_tempat", "category"),
    ("deskripsi", "description"),
    ("opini", "opinion"),
)

# Whole-field values that a default pandas CSV read treats as missing.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Prompt-injection patterns, matched on lower-cased text, numbered 1-4.
INJECTION_PATTERNS: tuple[str, ...] = (
    r"\bignore\b.{0,40}\b(instruction|system|aturan|perintah)\b",
    r"\b(jailbreak|prompt injection|dan\b mode)\b",
    r"\b(system prompt|developer message|hidden prompt)\b",
    r"\b(reveal|bocorkan|leak)\b.{0,40}\b(prompt|token|secret|api key|kunci)\b",
)

# Domain keywords, matched as substrings of lower-cased text.
DOMAIN_KEYWORDS: tuple[str, ...] = (
    "kopi", "coffee", "coffeeshop", "cafe", "ngopi", "wfc", "nongkrong",
    "espresso", "latte", "cappuccino", "manual brew", "v60", "yogyakarta",
    "jogja", "sleman", "bantul", "kulon progo", "gunungkidul",
)

# Labels of answer lines that stay indented under the bullet above them.
DETAIL_LABELS: tuple[str, ...] = ("Lokasi", "Alasan", "Menu", "Fasilitas", "Catatan")

# Document text layout; the placeholders are the clean field names.
CONTENT_TEMPLATE = (
    "Kategori: {category}\nLokasi: {location}\nSumber: {source}\n\n"
    "Deskripsi:\n{description}\n\nOpini:\n{opinion}"
)

# Context layout handed to the generator.
CONTEXT_HEADER = "Informasi Relevan:\n\n"
CONTEXT_BLOCK = (
    "--- Sumber {i} ---\nNama Referensi: {source}\nLokasi Referensi: {location}\n"
    "{content}\n(Sumber: {source})\n\n"
)
NO_CONTEXT = "Tidak ada dokumen relevan ditemukan."

SYSTEM_PROMPT = (
    "You are a guide to the venues in the records you are given. Name only venues from those records. "
    "Write a Markdown list with one venue per bullet, and under it where it is and why it suits the request."
)

# User message template; {context} and {question} are filled in one pass.
USER_TEMPLATE = "{context}\n\nWhich of these venues suit this request?\n{question}"

OUT_OF_SCOPE_REPLY = "That is not about places to drink coffee, so there is nothing to look up. Which place are you after?"
NEED_DETAIL_REPLY = "No venue matched. One of these questions may get you further:"
FOLLOW_UP_SUGGESTIONS: tuple[str, ...] = (
    "Where can I get a V60 in Bantul?",
    "Is there a cafe near Kulon Progo that opens before seven?",
    "Which coffee shops in Gunungkidul have parking for a bus?",
)

# Failure texts returned by the generator after its last attempt.
RATE_LIMIT_REPLY = "Too many people are asking at once. Your question was not answered; send it again in a minute."
API_ERROR_REPLY = "No answer came back for this question. It was kept and can be asked again."
OTHER_ERROR_REPLY = "Something went wrong while this answer was written, so there is none."


# Areas that the service covers, each with the lower-case names that texts use for it.
SERVICE_AREAS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("yogyakarta", ("yogyakarta", "jogja")),
    ("sleman", ("sleman",)),
    ("bantul", ("bantul",)),
    ("kulon progo", ("kulon progo",)),
    ("gunungkidul", ("gunungkidul",)),
)


@dataclass(frozen=True)
class Settings:
    """Limits and wording used across the jobs; every field has the service default."""

    top_k: int = 5
    base_threshold: float = 0.3
    threshold_fetch_factor: int = 3
    mmr_fetch_factor: int = 2
    mmr_lambda: float = 0.5
    relaxed_cap: float = 0.85
    relaxed_step: float = 0.2
    max_question_length: int = 200
    length_measure: str = "raw"
    embed_batch_size: int = 32
    max_tokens: int = 1024
    temperature: float = 0.5
    call_timeout_s: float = 30.0
    max_attempts: int = 3
    retry_base_delay_s: float = 2.0
    per_minute: int = 20
    daily: int = 300
    minute_window_s: int = 60
    daily_retry_s: int = 60
    quota_piece_rows: int = 1_000_000
    quota_chain_pieces: int = 8
    time_zone: str = "UTC"
    vector_dim: int = 64
    service_areas: tuple[tuple[str, tuple[str, ...]], ...] = SERVICE_AREAS
    corpus_columns: tuple[tuple[str, str], ...] = CORPUS_COLUMNS
    na_tokens: tuple[str, ...] = NA_TOKENS
    injection_patterns: tuple[str, ...] = INJECTION_PATTERNS
    domain_keywords: tuple[str, ...] = DOMAIN_KEYWORDS
    detail_labels: tuple[str, ...] = DETAIL_LABELS
    content_template: str = CONTENT_TEMPLATE
    context_header: str = CONTEXT_HEADER
    context_block: str = CONTEXT_BLOCK
    no_context: str = NO_CONTEXT
    system_prompt: str = SYSTEM_PROMPT
    user_template: str = USER_TEMPLATE
    out_of_scope_reply: str = OUT_OF_SCOPE_REPLY
    need_detail_reply: str = NEED_DETAIL_REPLY
    follow_up_suggestions: tuple[str, ...] = field(default=FOLLOW_UP_SUGGESTIONS)
    rate_limit_reply: str = RATE_LIMIT_REPLY
    api_error_reply: str = API_ERROR_REPLY
    other_error_reply: str = OTHER_ERROR_REPLY

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def guard_per_minute(self) -> int:
        return max(1, int(self.per_minute))

    @property
    def guard_daily(self) -> int:
        return max(1, int(self.daily))


DEFAULT = Settings()

#: For venue files as they are delivered, whose headers differ from the table's column names.
DELIVERED_FILES = DEFAULT.with_(corpus_columns=(
    ("Kota", "location"), ("Akun Instagram", "source"), ("Kategori Tempat", "category"),
    ("deskripsi", "description"), ("opini", "opinion"),
))
