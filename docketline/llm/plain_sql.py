"""Brute-force DuckDB SQL implementations of some corpus queries, used to verify the Spark code independently."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT side, id, least(len(words), 10) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY side, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
), item_windows AS (
    SELECT id AS item_id, n, words AS phrase FROM ahead WHERE side = 'item' AND len(words) = n
), document_windows AS (
    SELECT id AS doc_id, start, words[1:lengths.n] AS phrase
    FROM ahead, (SELECT DISTINCT n FROM item_windows) AS lengths WHERE side = 'document'
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = id WHERE side = 'document'
"""

URL_VERDICTS = r"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT parts.*, site || prefix AS rule, verdict,
           CASE WHEN site IS NOT NULL THEN NULL
                WHEN path LIKE '%.torrent' THEN '*/*.torrent$'
                WHEN host LIKE '%-pills%' THEN '*-pills*'
                WHEN path LIKE '%.apk' THEN '*/*.apk$'
                WHEN path LIKE '%.exe' THEN '*/*.exe$'
                WHEN host LIKE '%casino%' THEN '*casino*'
                WHEN host LIKE '%viagra%' THEN '*viagra*'
                WHEN host LIKE '%porn%' THEN '*porn*' END AS spam_rule
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(spam_rule IS NULL, 'allow', 'block')) AS verdict, spam_rule
FROM ruled
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), phrases AS (
    SELECT *, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS phrase
    FROM places
), windows AS (
    SELECT doc_id, word, place, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM phrases
), kept AS (
    SELECT doc_id, word, place FROM windows
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
), texts AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN texts USING (doc_id)
"""
