"""DuckDB reference queries for the outputs of `jobs`, limited to the columns that need no trained model."""

from string import ascii_lowercase, ascii_uppercase

from cartloom.llm.jobs import URL_RULES


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WHITESPACE_TOKENS_SQL = rf"""regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x20\x09-\x0D]+')"""
_ALPHANUMERIC_TOKENS_SQL = rf"""regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest({_WHITESPACE_TOKENS_SQL} || ['']) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS MATERIALIZED (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (phrase, width)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids,
        len(list_distinct(list(place) || list(place + 1))) - n_hit AS n_spans
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated,
    coalesce(n_spans, 0) AS n_spans
FROM docs LEFT JOIN totals USING (doc_id)
"""

# Brute-force comparison of all pairs that share a shingle, so only suitable for validating small tables.
DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents)
), members AS MATERIALIZED (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM docs UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM docs JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

RULED_URLS = f"""
WITH urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (verdict, suffix, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule,
    arg_max(verdict, length(suffix || prefix)) AS verdict
FROM urls LEFT JOIN rules ON (host = suffix OR ends_with(host, '.' || suffix)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
