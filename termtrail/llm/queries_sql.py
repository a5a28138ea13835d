"""DuckDB reference SQL for the corpus queries, covering the parts of their output that SQL can express."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

# The url_verdicts columns determined by the site rules. The verdict is null when no site rule matches.
SITE_VERDICTS = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page ORDER BY length(r.host || r.path) DESC) = 1
"""

_WORDS = r"""
SELECT row_number() OVER () AS document, doc_id,
       regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

# Compares every pair of documents that share a shingle, so it is only practical on small tables.
NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS MATERIALIZED ({_WORDS}), shingles AS MATERIALIZED (
    SELECT DISTINCT document,
           unnest(list_transform(range(1, greatest(len(words), 2)), lambda i: concat_ws(' ', words[i], words[i + 1])))
               AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT document, count(*) AS n_shingles FROM shingles GROUP BY document
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.document AS a, y.document AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.document = a JOIN sizes y ON y.document = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reach(document, doc_id) AS (
    SELECT document, doc_id FROM texts
    UNION
    SELECT b, doc_id FROM reach JOIN links ON a = document
), components AS (
    SELECT document, min(doc_id) AS component_id FROM reach GROUP BY document
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN components USING (document) LEFT JOIN sizes USING (document)
"""
