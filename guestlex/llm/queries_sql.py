"""DuckDB SQL reference implementations of some corpus queries, written for clarity rather than scale."""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEMPLATE.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM numbered
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS is_dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEMPLATE.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target FROM sized one JOIN sized other USING (shingle)
    GROUP BY source, target, one.n, other.n HAVING 100 * count(*) >= 90 * (one.n + other.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

_TERMS_EXPR = rf"unnest(regexp_extract_all({_LOWERCASE_TEMPLATE.format('text')}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BEST_MATCHING_DOCUMENTS = f"""
WITH uses AS (SELECT doc_id, {_TERMS_EXPR} AS term FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM uses),
dampings AS (
    SELECT doc_id, 50 + 50 * count(*) * n_documents // n_terms AS m
    FROM uses, corpus GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(DISTINCT doc_id) + 1)))::BIGINT AS w
    FROM uses, corpus GROUP BY term, n_documents
),
counts AS (SELECT doc_id, term, count(*) AS tf FROM uses GROUP BY ALL),
asked AS (SELECT DISTINCT item_id, {_TERMS_EXPR} AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN dampings USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
