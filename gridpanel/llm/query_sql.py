"""Brute-force DuckDB SQL reference implementations of four jobs in ``queries``, used to verify results in tests."""

from gridpanel.llm.license_templates import PHRASES, TEMPLATES
from gridpanel.llm.licenses import (
    CONTAINMENT_THRESHOLD,
    WORD_PATTERN,
    block_stride,
    split_words,
)
from gridpanel.llm.sharding import LCG_MULTIPLIER

_PHRASE_ROWS = ", ".join(
    str((split_words(phrase), label)) for phrase, label in PHRASES.items()
)
_TEMPLATE_ROWS = ", ".join(
    str(
        (
            template.label,
            template.marker or "",
            sorted(set(split_words(template.text))),
            block_stride(template),
        )
    )
    for template in TEMPLATES
)

DOCUMENT_LICENSES_SQL = f"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '{WORD_PATTERN}') AS words
    FROM documents
), mentions AS (
    SELECT n, label, unnest([at_word FOR at_word IN range(len(words))
                             IF words[at_word + 1 : at_word + len(phrase)] = phrase]) AS word
    FROM worded JOIN (VALUES {_PHRASE_ROWS}) phrases(phrase, label) ON list_has_all(words, phrase)
), blocks AS (
    SELECT n, label, marker, wanted,
           unnest([words[at_word + 1 : at_word + 2 * stride] FOR at_word IN range(0, len(words), stride)]) AS block
    FROM worded JOIN (VALUES {_TEMPLATE_ROWS}) templates(label, marker, wanted, stride)
         ON len(list_intersect(words, wanted)) / len(wanted) >= {CONTAINMENT_THRESHOLD}
), notices AS (
    SELECT n, IF(marker = '' OR list_contains(block, marker), label, NULL) AS label,
           len(list_intersect(block, wanted)) / len(wanted) AS containment
    FROM blocks WHERE containment >= {CONTAINMENT_THRESHOLD}
)
SELECT doc_id, len(words) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (word IS NOT NULL), '') AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(containment), 0) AS score
FROM worded LEFT JOIN (FROM mentions UNION ALL BY NAME FROM notices) USING (n)
GROUP BY n, doc_id, n_words
"""

DOCUMENT_SHARDS_SQL = f"""
WITH RECURSIVE walk(doc_id, state, shard) AS (
    SELECT DISTINCT doc_id, (coalesce(doc_id, 0) + {2**64}) % {2**64}, 0::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, (state * {LCG_MULTIPLIER} + 1) % {2**64} AS next_state,
           floor((shard + 1) * ({2**31}::DOUBLE / ((next_state >> 33) + 1)))::BIGINT
    FROM walk WHERE shard < 41
), homes AS (
    SELECT doc_id, (max(shard) FILTER (shard < 40))::INT AS shard, (max(shard) FILTER (shard < 41))::INT AS grown_shard
    FROM walk GROUP BY doc_id
)
SELECT documents.doc_id, coalesce(strlen(text), 0) + 16 AS size, 'key' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY documents.doc_id NULLS FIRST) - 1 AS slot, grown_shard
FROM documents JOIN homes ON documents.doc_id IS NOT DISTINCT FROM homes.doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, vectors.vec_id, list_inner_product(asking.vector, vectors.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) asking JOIN vectors ON asking.vec_id != vectors.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (('0x' || substr(digits, place // 8 * 10 + 1, 10))::BIGINT
                                                   >> (35 - place % 8 * 5)) % 32]
           FOR place IN range(32)], '') AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
