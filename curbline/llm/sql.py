"""DuckDB reference implementations of the queries in this package that SQL can express."""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url
    FROM pages
), parsed AS (
    SELECT page_id, url.path AS path,
           translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT domain || prefix AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(domain || prefix) DESC LIMIT 1
) ON true
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), stored AS MATERIALIZED (FROM texts), patterns AS (
    SELECT id::VARCHAR AS item_id, words[start:start + 9] AS pattern
    FROM stored, generate_series(1, greatest(len(words) - 9, 1)) AS starts(start)
    WHERE is_item AND len(words) > 0
), places AS (
    SELECT row_no, unnest(list_transform(words, lambda word, start:
        {'word': word, 'start': start, 'ahead': words[start:start + 9]}), max_depth := 2)
    FROM stored WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id, unnest(range(start, start + len(pattern))) AS place
    FROM places JOIN patterns ON word = pattern[1] AND ahead[1:len(pattern)] = pattern
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM stored LEFT JOIN found USING (row_no) WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT *,
           bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE removed IS NOT true GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
"""
