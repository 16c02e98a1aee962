"""What some corpus queries return, stated as plain SQL for DuckDB. The tests compare the two."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
)
SELECT *,
    if(payload_bytes >= 1000 AND row_number() OVER equal > 1, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 1000 AND row_number() OVER equal > 1, first(page_id) OVER equal, NULL) AS refers_to
FROM payloads
WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST)
"""

DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = a
    JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SEARCH_TERMS = rf"unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_SEARCH_TERMS} AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS length FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS n, sum(length) AS total FROM lengths),
norms AS (SELECT doc_id, 50 + 50 * length * n // total AS norm FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    GROUP BY term, n
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_SEARCH_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents),
uses AS MATERIALIZED (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
sources AS (SELECT DISTINCT lang, source FROM texts),
shares AS MATERIALIZED (
    SELECT lang, source, term, n IS NOT NULL AS is_used,
        1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // sum(coalesce(n, 0) + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS lang_p
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
),
gaps AS (
    SELECT lang, one.source, other.source AS item, one.is_used AS here, other.is_used AS there,
        abs(one.p - other.p) AS gap
    FROM shares AS one JOIN shares AS other USING (lang, term)
    UNION ALL
    SELECT lang, one.source, other.source, false, false, 0 FROM sources AS one JOIN sources AS other USING (lang)
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap)::BIGINT AS value,
        sum(if(here AND there, gap, 0))::BIGINT AS shared, sum(if(here AND NOT there, gap, 0))::BIGINT AS only_source,
        sum(if(there AND NOT here, gap, 0))::BIGINT AS only_item, sum(if(here OR there, 0, gap))::BIGINT AS absent
    FROM gaps
    WHERE source != item
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT lang, source, 'term' AS part, term AS item, (p - lang_p)::BIGINT AS value
    FROM shares
    WHERE is_used AND p > lang_p
)
SELECT lang, source, part, item, value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank,
    shared, only_source, only_item, absent
FROM parts
QUALIFY part = 'pair' OR rank <= 50
"""
