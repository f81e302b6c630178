"""DuckDB reference SQL for ``queries``, run against views named after the source tables."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_key, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS size,
        array_to_string(words[place:place + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place
          FROM worded WHERE kind = 'item' AND len(words) > 0)
), runs AS (
    SELECT row_key, place, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
          FROM worded, (SELECT DISTINCT size FROM windows) WHERE kind = 'document')
), hits AS (
    SELECT row_key, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_key, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
          FROM runs JOIN windows USING (phrase, size))
    GROUP BY row_key
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_key)
WHERE kind = 'document'
"""

EXACT_COPIES = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN latest END AS refers_to
FROM (SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS revisits
      FROM (SELECT page_id, coalesce(html, '') AS payload,
                max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
            FROM pages))
"""
