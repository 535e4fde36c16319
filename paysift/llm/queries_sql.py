"""DuckDB reference implementations of the queries in ``paysift.llm.queries`` that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_SEARCH = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n) AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, documents
),
norms AS (SELECT doc_id, 100 - 25 + (25 * n * documents) // terms AS m FROM lengths, corpus),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS own,
           string_split(left(filter_order, step - 1), '') AS earlier
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ) AS failed
    FROM texts
),
outcomes AS (
    SELECT *, contains(failed, own) AS fails_own,
           failed <> '' AND list_has_any(string_split(failed, ''), earlier) AS is_gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
),
counted AS (
    SELECT part, filter_order, step, own,
           count(*) FILTER (NOT is_gone AND NOT fails_own) AS kept,
           count(*) FILTER (NOT is_gone AND fails_own) AS removed,
           count(*) FILTER (is_gone AND fails_own) AS redundant,
           count(*) FILTER (failed = own) AS unique_fails,
           count(*) FILTER (NOT is_gone AND fails_own AND quality = 1) AS good_lost,
           count(*) FILTER (NOT is_gone AND fails_own AND toxic = 1) AS toxic_lost
    FROM outcomes
    GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM counted
"""
