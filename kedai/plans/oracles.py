"""DuckDB SQL stating what each job returns, over the tables registered as views.

Each constant is named for what it computes; ``ORACLE_SQL`` maps job names
to them.  Tests run a job and its SQL over the same small tables and compare.
The fragments below spell out the shared rules once: Unicode white space,
the missing-value tokens, the field cleaning, squared distance and the
adaptive cut.
"""

from __future__ import annotations

from kedai.config import DOMAIN_KEYWORDS, NA_TOKENS

# Unicode white space as in Python's str.isspace(), in RE2 syntax.
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _clean(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL OR {col} IN ({_NA_LIST}) THEN '' "
            f"ELSE trim(regexp_replace({col}, '{_WS}+', ' ', 'g'), ' ') END)")


def _trim_ws(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _words(col: str) -> str:
    return f"CAST(len(regexp_extract_all({col}, '[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+')) AS INTEGER)"


def _cut(words: str) -> str:
    return (f"(CASE WHEN {words} IS NULL THEN NULL WHEN {words} <= 3 THEN least(0.65::DOUBLE, 0.3::DOUBLE + 0.35::DOUBLE) "
            f"WHEN {words} <= 6 THEN least(0.55::DOUBLE, 0.3::DOUBLE + 0.25::DOUBLE) "
            f"WHEN {words} <= 10 THEN least(0.45::DOUBLE, 0.3::DOUBLE + 0.15::DOUBLE) "
            f"ELSE 0.3::DOUBLE END)")


def _domain(col: str) -> str:
    return "(" + " OR ".join(f"contains(lower({col}), '{k}')" for k in DOMAIN_KEYWORDS) + ")"


_SQ_DIST = ("list_reduce(list_transform(list_zip(q.embedding, d.embedding), "
            "lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE)), lambda a, b: a + b)")

_CLEAN_VENUES = f"""clean AS (
  SELECT row_id, {_clean('kota')} AS location, {_clean('akun_instagram')} AS source,
         {_clean('kategori_tempat')} AS category, {_clean('deskripsi')} AS description,
         {_clean('opini')} AS opinion
  FROM venue_rows)"""

_DOCS = """docs AS (
  SELECT v.row_id AS id, v.embedding FROM venue_vectors v
  WHERE v.embedding IS NOT NULL AND v.row_id IN (SELECT row_id FROM venue_rows))"""

_CANDIDATES = f"""{_DOCS},
qv AS (SELECT query_id, question, embedding FROM asked_questions WHERE embedding IS NOT NULL),
scored AS (SELECT q.query_id, d.id, {_SQ_DIST} AS score FROM qv q CROSS JOIN docs d),
cand AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, id) AS INTEGER) AS rank,
         id, score
  FROM scored QUALIFY rank <= 15)"""

_CUTS = f"""cuts AS (
  SELECT query_id, {_cut(_words('question'))} AS threshold, {_domain('question')} AS in_domain
  FROM qv),
relaxed AS (
  SELECT c.query_id, c.rank, c.id, c.score,
         CASE WHEN min(c.score) OVER (PARTITION BY c.query_id) >= t.threshold AND coalesce(t.in_domain, false)
              THEN least(0.85::DOUBLE, t.threshold + 0.2::DOUBLE) ELSE t.threshold END AS cut_used
  FROM cand c JOIN cuts t USING (query_id)),
hits AS (SELECT query_id, rank, id, score, cut_used FROM relaxed WHERE score < cut_used AND rank <= 5)"""

_CONTENT = ("'Kategori: ' || category || chr(10) || 'Lokasi: ' || location || chr(10) || 'Sumber: ' || source "
            "|| chr(10) || chr(10) || 'Deskripsi:' || chr(10) || description || chr(10) || chr(10) "
            "|| 'Opini:' || chr(10) || opinion")

_CONTEXT_BLOCK = ("'--- Sumber ' || n || ' ---' || chr(10) || 'Nama Referensi: ' || source || chr(10) "
                  "|| 'Lokasi Referensi: ' || location || chr(10) || content || chr(10) "
                  "|| '(Sumber: ' || source || ')' || chr(10) || chr(10)")

SELECTED_CORPUS_COLUMNS_SQL = """
SELECT row_id, kota AS location, akun_instagram AS source, kategori_tempat AS category,
       deskripsi AS description, opini AS opinion
FROM venue_rows"""

CLEANED_VENUE_FIELDS_SQL = f"""
WITH {_CLEAN_VENUES}
SELECT * FROM clean"""

DELIVERY_ORDER_IDS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY src_file::BLOB, src_line, row_id) AS id FROM venue_rows"""

VENUE_DOCUMENTS_SQL = f"""
WITH {_CLEAN_VENUES}
SELECT row_id AS id, {_CONTENT} AS content,
       {{'id': row_id, 'category': category, 'location': location, 'source': source}} AS metadata
FROM clean"""

CACHED_VECTOR_INDEX_SQL = f"""
WITH {_CLEAN_VENUES}
SELECT c.row_id AS id, {_CONTENT} AS content,
       {{'id': c.row_id, 'category': category, 'location': location, 'source': source}} AS metadata,
       v.embedding
FROM clean c JOIN venue_vectors v ON v.row_id = c.row_id
WHERE v.embedding IS NOT NULL"""

INDEX_DOCUMENT_COUNT_SQL = """
SELECT count(*) AS doc_count, count(*) > 0 AS ready FROM venue_rows"""

VECTOR_PROBLEMS_SQL = """
SELECT v.row_id,
  CASE WHEN v.embedding IS NULL THEN 'null_embedding'
       WHEN v.row_id NOT IN (SELECT row_id FROM venue_rows) THEN 'orphan'
       WHEN len(v.embedding) <> 64 THEN 'bad_dimension'
       WHEN list_bool_or(list_transform(v.embedding, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
  END AS problem
FROM venue_vectors v"""

QUESTION_STATUS_SQL = f"""
SELECT query_id, {_trim_ws('question')} AS question_clean,
  CASE WHEN question IS NULL OR {_trim_ws('question')} = '' THEN 'empty'
       WHEN length(question) > 200 THEN 'too_long' ELSE 'ok' END AS status
FROM asked_questions"""

DOMAIN_FLAGS_SQL = f"""
SELECT query_id, {_domain('question')} AS in_domain FROM asked_questions"""

ADAPTIVE_CUTS_SQL = f"""
WITH w AS (SELECT query_id, {_words('question')} AS word_count FROM asked_questions WHERE question IS NOT NULL)
SELECT query_id, word_count, {_cut('word_count')} AS threshold,
       least(0.85::DOUBLE, {_cut('word_count')} + 0.2::DOUBLE) AS relaxed
FROM w"""

KEYWORD_QUESTION_COUNTS_SQL = "\nSELECT keyword, count(q.query_id) AS questions FROM (VALUES " + ", ".join(
    f"('{k}')" for k in DOMAIN_KEYWORDS) + """) AS kw(keyword)
LEFT JOIN asked_questions q ON contains(lower(q.question), kw.keyword)
GROUP BY keyword"""

REPEATED_QUESTION_GROUPS_SQL = f"""
WITH n AS (
  SELECT query_id, asked_at, trim(regexp_replace(lower(question), '{_WS}+', ' ', 'g'), ' ') AS question_norm
  FROM asked_questions WHERE question IS NOT NULL AND {_trim_ws('question')} <> '')
SELECT question_norm, count(*) AS times, arg_min(query_id, (asked_at, query_id)) AS first_query_id,
       list_sort(list(query_id)) AS query_ids
FROM n GROUP BY question_norm HAVING count(*) >= 2"""

_FIELD_PROFILE = " UNION ALL ".join(
    f"""SELECT '{src}' AS field, count(*) AS rows, count(*) FILTER (WHERE {src} IS NULL) AS nulls,
       count(*) FILTER (WHERE {src} IN ({_NA_LIST})) AS na_tokens,
       count(*) FILTER (WHERE {_clean(src)} = '') AS empty_after_clean,
       count(*) FILTER (WHERE {src} IS NOT NULL AND {_clean(src)} <> {src}) AS changed,
       CAST(max(length({_clean(src)})) AS INTEGER) AS max_clean_length FROM venue_rows"""
    for src in ("kota", "akun_instagram", "kategori_tempat", "deskripsi", "opini"))

CORPUS_FIELD_PROFILE_SQL = "\n" + _FIELD_PROFILE

DUPLICATE_VENUE_GROUPS_SQL = f"""
WITH {_CLEAN_VENUES}
SELECT min(row_id) AS first_row_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids
FROM clean GROUP BY location, source, category, description, opinion HAVING count(*) >= 2"""

CITY_CATEGORY_ROLLUP_SQL = f"""
WITH {_CLEAN_VENUES}
SELECT location, category, count(*) AS records,
       count(DISTINCT CASE WHEN source <> '' THEN source END) AS distinct_sources
FROM clean GROUP BY ROLLUP (location, category)"""

NEAREST_DOCUMENTS_SQL = f"""
WITH {_CANDIDATES}
SELECT query_id, rank, id, score FROM cand WHERE rank <= 5"""

THRESHOLD_HITS_SQL = f"""
WITH {_CANDIDATES}
SELECT query_id, rank, id, score FROM cand WHERE score < 0.3::DOUBLE AND rank <= 5"""

CANDIDATE_DIAGNOSTICS_SQL = f"""
WITH {_CANDIDATES}
SELECT query_id, rank, id, score, score < 0.3::DOUBLE AND rank <= 5 AS accepted,
  CASE WHEN score < 0.3::DOUBLE AND rank <= 5 THEN NULL
       WHEN score >= 0.3::DOUBLE THEN 'over_threshold' ELSE 'over_k' END AS reject_reason
FROM cand"""

RELAXED_HITS_SQL = f"""
WITH {_CANDIDATES}, {_CUTS}
SELECT query_id, rank, id, score, cut_used FROM hits"""

_FIRST_CUT_HITS = f"""{_CANDIDATES}, {_CUTS},
first_hits AS (
  SELECT c.query_id, c.rank, c.id, c.score FROM cand c JOIN cuts t USING (query_id)
  WHERE c.score < t.threshold AND c.rank <= 5)"""

_CONTEXT_OF = f"""{_CLEAN_VENUES},
blocks AS (
  SELECT h.query_id, h.rank, source, location, {_CONTENT} AS content,
         row_number() OVER (PARTITION BY h.query_id ORDER BY h.rank) AS n
  FROM HITS h JOIN clean c ON c.row_id = h.id),
ctx AS (
  SELECT query_id, count(*) AS n_hits,
         string_agg({_CONTEXT_BLOCK}, '' ORDER BY n) AS blocks
  FROM blocks GROUP BY query_id)"""

QUESTION_CONTEXT_SQL = f"""
WITH {_FIRST_CUT_HITS}, {_CONTEXT_OF.replace('HITS', 'first_hits')}
SELECT q.query_id, CAST(coalesce(x.n_hits, 0) AS INTEGER) AS n_sources,
       CASE WHEN x.n_hits IS NULL THEN 'Tidak ada dokumen relevan ditemukan.'
            ELSE 'Informasi Relevan:' || chr(10) || chr(10) || x.blocks END AS context
FROM qv q LEFT JOIN ctx x USING (query_id)"""

ASSEMBLED_CONTEXT_SQL = f"""
WITH {_CANDIDATES}, {_CUTS}, {_CONTEXT_OF.replace('HITS', 'hits')}
SELECT q.query_id, CAST(coalesce(x.n_hits, 0) AS INTEGER) AS n_hits,
       CASE WHEN x.n_hits IS NULL THEN 'Tidak ada dokumen relevan ditemukan.'
            ELSE 'Informasi Relevan:' || chr(10) || chr(10) || x.blocks END AS context
FROM qv q LEFT JOIN ctx x USING (query_id)"""

CITED_SOURCES_SQL = f"""
WITH {_CANDIDATES}, {_CUTS}, {_CLEAN_VENUES}
SELECT h.query_id, list({{'name': c.source, 'location': c.location}} ORDER BY h.rank) AS sources
FROM hits h JOIN clean c ON c.row_id = h.id GROUP BY h.query_id"""

CONTEXT_SIZE_BY_TIER_SQL = f"""
WITH {_CANDIDATES}, {_CUTS}, {_CONTEXT_OF.replace('HITS', 'hits')},
words AS (SELECT query_id, {_words('question')} AS wc FROM qv)
SELECT CASE WHEN wc <= 3 THEN '1-3' WHEN wc <= 6 THEN '4-6' WHEN wc <= 10 THEN '7-10' ELSE '11+' END AS tier,
       count(*) AS questions, avg(n_hits)::DOUBLE AS mean_hits,
       avg(length('Informasi Relevan:' || chr(10) || chr(10) || blocks))::DOUBLE AS mean_chars,
       CAST(max(length('Informasi Relevan:' || chr(10) || chr(10) || blocks)) AS INTEGER) AS max_chars
FROM ctx JOIN words USING (query_id) GROUP BY tier"""

TIER_OUTCOMES_SQL = f"""
WITH {_DOCS},
qv AS (SELECT query_id, question, embedding FROM asked_questions
       WHERE embedding IS NOT NULL AND {_trim_ws('question')} <> ''),
best AS (SELECT q.query_id, min({_SQ_DIST}) AS best FROM qv q CROSS JOIN docs d GROUP BY q.query_id),
t AS (SELECT query_id, {_words('question')} AS wc, {_cut(_words('question'))} AS threshold,
             {_domain('question')} AS in_domain FROM qv),
o AS (SELECT t.*, b.best, b.best < t.threshold AS first_pass,
             NOT (b.best < t.threshold) AND t.in_domain AND b.best < least(0.85::DOUBLE, t.threshold + 0.2::DOUBLE) AS relaxed_only
      FROM t LEFT JOIN best b USING (query_id))
SELECT CASE WHEN wc <= 3 THEN '1-3' WHEN wc <= 6 THEN '4-6' WHEN wc <= 10 THEN '7-10' ELSE '11+' END AS tier,
       count(*) AS questions, count(*) FILTER (WHERE first_pass) AS first_pass,
       count(*) FILTER (WHERE relaxed_only) AS relaxed_only,
       count(*) FILTER (WHERE NOT coalesce(first_pass, false) AND NOT coalesce(relaxed_only, false)) AS none
FROM o GROUP BY tier"""

DOCUMENT_HIT_FREQUENCY_SQL = f"""
WITH {_FIRST_CUT_HITS}
SELECT id, count(*) AS hits, CAST(min(rank) AS INTEGER) AS best_rank, avg(score)::DOUBLE AS mean_score
FROM first_hits GROUP BY id"""

UNREACHED_DOCUMENTS_SQL = f"""
WITH {_CANDIDATES}, {_CLEAN_VENUES}
SELECT d.id, c.location, c.category FROM docs d JOIN clean c ON c.row_id = d.id
WHERE d.id NOT IN (SELECT id FROM cand WHERE rank <= 5)"""

NEAR_DUPLICATE_PAIRS_SQL = f"""
WITH {_DOCS}, {_CLEAN_VENUES},
content AS (SELECT row_id AS id, {_CONTENT} AS content FROM clean),
pairs AS (
  SELECT q.id AS id_a, d.id AS id_b, {_SQ_DIST} AS score
  FROM docs q JOIN docs d ON q.id < d.id)
SELECT p.id_a, p.id_b, p.score, ca.content = cb.content AS same_text
FROM pairs p JOIN content ca ON ca.id = p.id_a JOIN content cb ON cb.id = p.id_b
WHERE p.score <= 0.01::DOUBLE"""

LATEST_ATTEMPTS_SQL = """
SELECT query_id, arg_max(answer_id, (attempt, generated_at, answer_id)) AS answer_id,
       CAST(max(attempt) AS INTEGER) AS attempt,
       arg_max(error_kind IS NULL, (attempt, generated_at, answer_id)) AS answered,
       count(*) AS n_attempts
FROM draft_answers GROUP BY query_id"""

_JS_WS = r"[\t\n\x{0b}\x{0c}\r \x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"

_URL = f"""(CASE
  WHEN t IS NULL OR t = '' THEN NULL
  WHEN starts_with(t, 'http://') OR starts_with(t, 'https://') THEN t
  WHEN regexp_replace(regexp_replace(t, '^@+', ''), '^/+|/+$', '', 'g') = '' THEN NULL
  ELSE 'https://www.instagram.com/' || regexp_replace(regexp_replace(t, '^@+', ''), '^/+|/+$', '', 'g') || '/' END)"""

CITATION_LINKS_SQL = f"""
WITH e AS (
  SELECT answer_id, unnest(sources) AS s, unnest(generate_series(1, len(sources))) AS position
  FROM draft_answers WHERE sources IS NOT NULL AND len(sources) > 0),
t AS (SELECT answer_id, CAST(position AS INTEGER) AS position, s.name AS name, s.location AS location,
             regexp_replace(s.name, '^{_JS_WS}+|{_JS_WS}+$', '', 'g') AS t FROM e)
SELECT answer_id, position, name, location, {_URL} AS url FROM t"""

CITED_HANDLE_COUNTS_SQL = f"""
WITH latest AS (
  SELECT query_id, arg_max(answer_id, (attempt, generated_at, answer_id)) AS answer_id FROM draft_answers
  GROUP BY query_id),
final AS (SELECT d.* FROM draft_answers d JOIN latest l USING (answer_id) WHERE d.error_kind IS NULL),
e AS (SELECT answer_id, unnest(sources) AS s FROM final WHERE sources IS NOT NULL),
t AS (SELECT answer_id, regexp_replace(s.name, '^{_JS_WS}+|{_JS_WS}+$', '', 'g') AS t FROM e),
u AS (SELECT answer_id, {_URL} AS url FROM t)
SELECT url, count(*) AS citations, count(DISTINCT answer_id) AS answers FROM u WHERE url IS NOT NULL GROUP BY url"""

GENERATION_FAILURES_SQL = """
SELECT model, CAST(generated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       count(error_kind) AS failures,
       count(*) FILTER (WHERE error_kind = 'rate_limit') AS rate_limited,
       count(*) FILTER (WHERE error_kind = 'api_error') AS api_errors,
       count(*) FILTER (WHERE error_kind IS NOT NULL AND error_kind NOT IN ('rate_limit', 'api_error')) AS other_errors,
       CAST(max(attempt) AS INTEGER) AS max_attempt
FROM draft_answers GROUP BY ALL"""

_FIRST_FORWARDED = _trim_ws("split_part(forwarded_for, ',', 1)")
_CLIENT = (f"(CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' THEN {_FIRST_FORWARDED} "
           f"WHEN peer_host IS NOT NULL AND peer_host <> '' THEN peer_host ELSE 'unknown' END)")

REQUEST_CLIENTS_SQL = f"""
SELECT DISTINCT request_id, {_CLIENT} AS client FROM chat_requests"""

DISTINCT_REQUEST_LOG_SQL = """
SELECT DISTINCT request_id, ts, logged_at, forwarded_for, peer_host, question FROM chat_requests"""

DAILY_QUOTA_DECISIONS_SQL = f"""
WITH d AS (SELECT DISTINCT request_id, ts, {_CLIENT} AS client FROM chat_requests),
r AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             row_number() OVER (PARTITION BY client, CAST(ts AT TIME ZONE 'UTC' AS DATE) ORDER BY ts, request_id) AS n
      FROM d)
SELECT request_id, client, day, n <= 300 AS allowed, CASE WHEN n <= 300 THEN 'ok' ELSE 'daily' END AS reason,
       CAST(CASE WHEN n <= 300 THEN 0 ELSE 60 END AS INTEGER) AS retry_after_seconds
FROM r"""

LATE_LINES_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT request_id, ts, logged_at FROM chat_requests),
o AS (SELECT *, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS lag,
             max(ts) OVER (ORDER BY logged_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM d)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE lag > 60) AS late,
       max(lag)::DOUBLE AS max_lag_seconds, count(*) FILTER (WHERE ts < before) AS out_of_order
FROM o GROUP BY day"""

DAILY_DISTINCT_CLIENTS_SQL = f"""
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT {_CLIENT}) AS clients_est
FROM chat_requests GROUP BY day"""

_USABLE = "coalesce(len({0}) = 64 AND len(list_filter({0}, lambda x: isfinite(x))) = 64, false)"

STORED_VECTOR_SEARCH_SQL = f"""
WITH docs AS (
  SELECT row_id AS id, embedding, model FROM venue_vectors
  WHERE {_USABLE.format('embedding')} AND row_id IN (SELECT row_id FROM venue_rows)),
v AS (
  SELECT query_id, vector_id, model, embedding, embedded_at,
         {_USABLE.format('embedding')} AND coalesce(model IN (SELECT model FROM docs WHERE model IS NOT NULL), false) AS ok
  FROM question_vectors),
q AS (SELECT * FROM v WHERE ok QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY embedded_at DESC, vector_id DESC) = 1),
near AS (
  SELECT q.query_id, d.id, row_number() OVER (PARTITION BY q.query_id ORDER BY {_SQ_DIST}, d.id) AS rank
  FROM q JOIN docs d USING (model) QUALIFY rank <= 5),
ids AS (SELECT query_id, list(id ORDER BY rank) AS ids FROM near GROUP BY query_id)
SELECT v.query_id, any_value(q.vector_id) AS vector_id, count(*) FILTER (WHERE NOT v.ok) AS refused,
       coalesce(any_value(ids.ids), []) AS ids
FROM v LEFT JOIN q USING (query_id) LEFT JOIN ids USING (query_id) GROUP BY v.query_id"""

_ASKED = f"trim(regexp_replace(lower(question), '{_WS}+', ' ', 'g'), ' ')"

REUSED_ANSWERS_SQL = f"""
WITH known AS (
  SELECT {_ASKED} AS asked, answer_id, generated_at, answer
  FROM draft_answers JOIN asked_questions USING (query_id) WHERE error_kind IS NULL),
wanted AS (
  SELECT DISTINCT request_id, ts, {_ASKED} AS asked FROM chat_requests WHERE {_ASKED} <> '')
SELECT request_id, answer_id, generated_at, answer
FROM wanted w LEFT JOIN known k ON k.asked = w.asked AND k.generated_at <= w.ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY generated_at DESC NULLS LAST, answer_id DESC) = 1"""

COMPLETE_ANSWERS_BY_TIER_SQL = f"""
WITH {_CANDIDATES}, {_CUTS},
per_answer AS (
  SELECT a.answer_id, any_value({_words('q.question')}) AS words,
         bool_and(EXISTS (SELECT 1 FROM answer_citations c WHERE c.answer_id = a.answer_id AND c.row_id = h.id)) AS complete
  FROM draft_answers a JOIN asked_questions q USING (query_id) JOIN hits h USING (query_id)
  WHERE a.error_kind IS NULL AND {_trim_ws('q.question')} <> '' GROUP BY a.answer_id)
SELECT CASE WHEN words <= 3 THEN '1-3' WHEN words <= 6 THEN '4-6' WHEN words <= 10 THEN '7-10' ELSE '11+' END AS tier,
       count(*) AS answers, count(*) FILTER (WHERE complete) AS complete, avg(complete::INTEGER)::DOUBLE AS share
FROM per_answer GROUP BY tier"""

ASKED_AREAS_SQL = f"""
WITH {_CANDIDATES}, {_CUTS}, {_CLEAN_VENUES},
names(area, name) AS (VALUES ('yogyakarta', 'yogyakarta'), ('yogyakarta', 'jogja'), ('sleman', 'sleman'), ('bantul', 'bantul'),
                             ('kulon progo', 'kulon progo'), ('gunungkidul', 'gunungkidul')),
places AS (SELECT DISTINCT area, row_id FROM clean JOIN names ON contains(lower(location), name)),
asked AS (SELECT DISTINCT area, query_id FROM asked_questions JOIN names ON contains(lower(question), name))
SELECT area, (SELECT count(*) FROM places p WHERE p.area = n.area) AS venues,
       (SELECT count(*) FROM asked a WHERE a.area = n.area) AS questions,
       (SELECT count(DISTINCT h.query_id) FROM hits h JOIN asked a USING (query_id) WHERE a.area = n.area) AS answered,
       (SELECT count(*) FROM hits h JOIN asked a USING (query_id) WHERE a.area = n.area) AS hits,
       (SELECT count(*) FROM hits h JOIN asked a USING (query_id) JOIN places p ON p.row_id = h.id AND p.area = a.area
        WHERE a.area = n.area) AS local_hits
FROM (SELECT DISTINCT area FROM names) n"""

_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{N}}]+')"
_VENUE_WORDS = _WORDS.format("concat_ws(' ', location, source, category, description, opinion)")

_KEYWORD_HITS = f"""{_CLEAN_VENUES},
lengths AS (SELECT row_id AS id, len({_VENUE_WORDS}) AS w FROM clean),
counted AS (SELECT id, word, count(*) AS f FROM (SELECT row_id AS id, unnest({_VENUE_WORDS}) AS word FROM clean) GROUP BY ALL),
holding AS (SELECT word, count(*) AS n FROM counted GROUP BY word),
asked_words AS (SELECT DISTINCT query_id, unnest({_WORDS.format('question')}) AS word FROM asked_questions),
matched AS (
  SELECT query_id, id, sum(ln(1 + (docs_n - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE))
                           * 2.2::DOUBLE * f / (f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * w / mean_w))) AS score
  FROM asked_words JOIN counted USING (word) JOIN holding USING (word) JOIN lengths USING (id),
       (SELECT count(*) AS docs_n, avg(w) AS mean_w FROM lengths)
  GROUP BY ALL),
keyword AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score
  FROM matched)"""

KEYWORD_MATCHES_SQL = f"""
WITH {_KEYWORD_HITS}
SELECT query_id, rank, id, score FROM keyword WHERE rank <= 5"""

_HYBRID_HITS = f"""{_CANDIDATES}, {_KEYWORD_HITS},
fused AS (
  SELECT coalesce(v.query_id, k.query_id) AS query_id, coalesce(v.id, k.id) AS id, v.rank AS vector_rank, k.rank AS keyword_rank,
         coalesce(1::DOUBLE / (60 + v.rank), 0) + coalesce(1::DOUBLE / (60 + k.rank), 0) AS score
  FROM (SELECT * FROM cand WHERE rank <= 15) v
  FULL JOIN (SELECT * FROM keyword WHERE rank <= 15) k ON v.query_id = k.query_id AND v.id = k.id),
hybrid AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vector_rank NULLS LAST, id) AS INTEGER) AS rank
  FROM fused)"""

FUSED_MATCHES_SQL = f"""
WITH {_HYBRID_HITS}
SELECT query_id, rank, id, score, vector_rank, keyword_rank FROM hybrid WHERE rank <= 5"""

NEAREST_IN_NAMED_AREA_SQL = f"""
WITH {_CLEAN_VENUES},
names(area, name) AS (VALUES ('yogyakarta', 'yogyakarta'), ('yogyakarta', 'jogja'), ('sleman', 'sleman'), ('bantul', 'bantul'),
                             ('kulon progo', 'kulon progo'), ('gunungkidul', 'gunungkidul')),
d AS (SELECT v.row_id AS id, v.embedding, location FROM venue_vectors v JOIN clean USING (row_id)
      WHERE len(v.embedding) = 64 AND len(list_filter(v.embedding, lambda x: isfinite(x))) = 64),
q AS (SELECT * FROM asked_questions WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
places AS (SELECT DISTINCT area, id FROM d JOIN names ON contains(lower(location), name)),
asked AS (SELECT DISTINCT area, query_id FROM q JOIN names ON contains(lower(question), name)),
allowed AS (
  SELECT DISTINCT query_id, id FROM asked JOIN places USING (area)
  UNION ALL SELECT query_id, id FROM q CROSS JOIN d WHERE query_id NOT IN (SELECT query_id FROM asked)),
scored AS (SELECT query_id, id, {_SQ_DIST} AS score FROM allowed JOIN q USING (query_id) JOIN d USING (id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, id) AS INTEGER) AS rank FROM scored)
SELECT query_id, rank, id, score FROM ranked WHERE rank <= 5"""

_RELEVANT = """relevant AS (
  SELECT DISTINCT query_id, row_id AS id FROM answer_citations JOIN draft_answers USING (answer_id)
  WHERE row_id IN (SELECT row_id FROM venue_rows) AND query_id IN (SELECT query_id FROM asked_questions)),
wanted AS (SELECT query_id, count(*) AS n FROM relevant GROUP BY query_id)"""

RETRIEVAL_QUALITY_SQL = f"""
WITH {_HYBRID_HITS}, {_RELEVANT},
found AS (
  SELECT 'vector' AS method, query_id, rank, id FROM cand WHERE rank <= 5
  UNION ALL SELECT 'keyword', query_id, rank, id FROM keyword WHERE rank <= 5
  UNION ALL SELECT 'hybrid', query_id, rank, id FROM hybrid WHERE rank <= 5),
hits AS (SELECT method, query_id, count(*) AS n_right, min(rank) AS first FROM found JOIN relevant USING (query_id, id) GROUP BY ALL)
SELECT m.method, count(w.query_id) AS questions, avg(CASE WHEN w.query_id IS NULL THEN NULL WHEN first IS NULL THEN 0 ELSE 1 END) AS hit_rate,
       avg(CASE WHEN w.query_id IS NOT NULL THEN coalesce(n_right / w.n, 0) END) AS recall,
       avg(CASE WHEN w.query_id IS NOT NULL THEN coalesce(1 / first, 0) END) AS mrr
FROM (VALUES ('vector'), ('keyword'), ('hybrid')) m(method) LEFT JOIN wanted w ON true
LEFT JOIN hits h ON h.method = m.method AND h.query_id = w.query_id
GROUP BY m.method"""

BEST_DISTANCE_CUTS_SQL = f"""
WITH {_CANDIDATES}, {_CUTS}, {_RELEVANT},
q5 AS (
  SELECT query_id, w.n, threshold,
         CASE WHEN wc <= 3 THEN '1-3' WHEN wc <= 6 THEN '4-6' WHEN wc <= 10 THEN '7-10' ELSE '11+' END AS tier
  FROM (SELECT query_id, {_words('question')} AS wc FROM qv WHERE question IS NOT NULL) JOIN wanted w USING (query_id) JOIN cuts USING (query_id)),
judged AS (
  SELECT tier, c.score, threshold, CASE WHEN r.id IS NULL THEN 0 ELSE 1 END AS good
  FROM cand c JOIN q5 USING (query_id) LEFT JOIN relevant r ON r.query_id = c.query_id AND r.id = c.id WHERE c.rank <= 5),
totals AS (SELECT tier, count(*) AS questions, sum(n) AS relevant FROM q5 GROUP BY tier),
tried AS (
  SELECT t.tier, i / 100 AS cut, questions,
         2 * coalesce(sum(good) FILTER (score < i / 100), 0) / (count(score) FILTER (score < i / 100) + relevant) AS f1
  FROM totals t CROSS JOIN range(1, 401) s(i) LEFT JOIN judged j ON j.tier = t.tier GROUP BY t.tier, i, questions, relevant),
best AS (SELECT *, row_number() OVER (PARTITION BY tier ORDER BY f1 DESC, cut) AS place FROM tried)
SELECT b.tier, b.questions, b.cut AS best_cut, b.f1 AS best_f1,
       (SELECT 2 * coalesce(sum(good) FILTER (score < threshold), 0) / (count(*) FILTER (score < threshold) + any_value(t.relevant))
        FROM totals t LEFT JOIN judged j ON j.tier = t.tier WHERE t.tier = b.tier) AS current_f1
FROM best b WHERE place = 1"""

CLIENT_VISITS_SQL = f"""
WITH requests AS (SELECT DISTINCT request_id, ts, {_CLIENT} AS client FROM chat_requests),
starts AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS first FROM requests
  WINDOW w AS (PARTITION BY client ORDER BY ts, request_id)),
visits AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY client ORDER BY ts, request_id) AS visit FROM starts)
SELECT client, min(ts) AS session_start, max(ts) AS last_request, count(*) AS requests FROM visits GROUP BY client, visit"""

FIRST_ANSWER_WAITS_SQL = """
SELECT q.query_id, count(a.answer_id) > 0 AS answered,
       arg_min(a.answer_id, (a.generated_at, a.answer_id)) AS answer_id,
       (epoch_us(min(a.generated_at)) - epoch_us(any_value(q.asked_at))) / 1e6 AS wait_seconds
FROM asked_questions q LEFT JOIN draft_answers a
  ON a.query_id = q.query_id AND a.error_kind IS NULL
 AND a.generated_at BETWEEN q.asked_at AND q.asked_at + INTERVAL 24 HOUR
GROUP BY q.query_id"""

DOCUMENT_TEXT_MEASURES_SQL = f"""
SELECT id, CAST([length(t), length(t) - length(replace(t, ' ', '')), length(t) - length(replace(t, chr(10), ''))] AS FLOAT[]) AS embedding
FROM (SELECT id, 'passage: ' || content AS t FROM ({VENUE_DOCUMENTS_SQL}))"""


ORACLE_SQL: dict[str, str] = {
    "keyword_search": KEYWORD_MATCHES_SQL,
    "hybrid_search": FUSED_MATCHES_SQL,
    "search_named_area": NEAREST_IN_NAMED_AREA_SQL,
    "evaluate_retrieval": RETRIEVAL_QUALITY_SQL,
    "tune_distance_cuts": BEST_DISTANCE_CUTS_SQL,
    "search_stored_vectors": STORED_VECTOR_SEARCH_SQL,
    "reuse_answers": REUSED_ANSWERS_SQL,
    "answer_quality_by_tier": COMPLETE_ANSWERS_BY_TIER_SQL,
    "asked_area_report": ASKED_AREAS_SQL,
    "select_corpus_columns": SELECTED_CORPUS_COLUMNS_SQL,
    "clean_text": CLEANED_VENUE_FIELDS_SQL,
    "assign_ids": DELIVERY_ORDER_IDS_SQL,
    "build_documents": VENUE_DOCUMENTS_SQL,
    "index_from_cached_vectors": CACHED_VECTOR_INDEX_SQL,
    "index_count": INDEX_DOCUMENT_COUNT_SQL,
    "validate_vectors": VECTOR_PROBLEMS_SQL,
    "validate_questions": QUESTION_STATUS_SQL,
    "flag_domain": DOMAIN_FLAGS_SQL,
    "adaptive_threshold": ADAPTIVE_CUTS_SQL,
    "keyword_hit_counts": KEYWORD_QUESTION_COUNTS_SQL,
    "repeated_questions": REPEATED_QUESTION_GROUPS_SQL,
    "corpus_quality_report": CORPUS_FIELD_PROFILE_SQL,
    "corpus_duplicates": DUPLICATE_VENUE_GROUPS_SQL,
    "corpus_rollup": CITY_CATEGORY_ROLLUP_SQL,
    "similarity_topk": NEAREST_DOCUMENTS_SQL,
    "threshold_retrieve": THRESHOLD_HITS_SQL,
    "retrieval_diagnostics": CANDIDATE_DIAGNOSTICS_SQL,
    "relaxed_retrieve": RELAXED_HITS_SQL,
    "question_context": QUESTION_CONTEXT_SQL,
    "assemble_context": ASSEMBLED_CONTEXT_SQL,
    "collect_sources": CITED_SOURCES_SQL,
    "context_length_stats": CONTEXT_SIZE_BY_TIER_SQL,
    "threshold_tier_outcomes": TIER_OUTCOMES_SQL,
    "document_retrieval_frequency": DOCUMENT_HIT_FREQUENCY_SQL,
    "unretrieved_documents": UNREACHED_DOCUMENTS_SQL,
    "near_duplicate_documents": NEAR_DUPLICATE_PAIRS_SQL,
    "latest_answer_per_question": LATEST_ATTEMPTS_SQL,
    "link_sources": CITATION_LINKS_SQL,
    "source_citation_counts": CITED_HANDLE_COUNTS_SQL,
    "generation_error_summary": GENERATION_FAILURES_SQL,
    "resolve_clients": REQUEST_CLIENTS_SQL,
    "dedupe_request_log": DISTINCT_REQUEST_LOG_SQL,
    "daily_quota": DAILY_QUOTA_DECISIONS_SQL,
    "client_sessions_stream": CLIENT_VISITS_SQL,
    "unanswered_questions_stream": FIRST_ANSWER_WAITS_SQL,
    "embed_over_http": DOCUMENT_TEXT_MEASURES_SQL,
    "late_request_report": LATE_LINES_BY_DAY_SQL,
    "distinct_clients_daily_approx": DAILY_DISTINCT_CLIENTS_SQL,
}
