"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

BENCHMARK_CONTAMINATION = r"""
    WITH texts AS (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    ),
    worded AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ),
    lengths AS (
        SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE is_item AND len(words) > 0
    ),
    placed AS (
        SELECT row_no, is_item, id, n, len(words) AS n_words,
               unnest(range(len(words))) AS start, unnest(words) AS word
        FROM worded, lengths WHERE NOT is_item OR n = least(len(words), 13)
    ),
    runs AS MATERIALIZED (
        SELECT row_no, is_item, id, n, start, string_agg(word, ' ') OVER (
            PARTITION BY row_no, n ORDER BY start ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING
        ) AS passage
        FROM placed QUALIFY start + n <= n_words
    ),
    hits AS (
        SELECT document.row_no,
               list_unique(flatten(list(range(document.start, document.start + item.n)))) AS hit,
               list_sort(list_distinct(list(item.id::VARCHAR))) AS ids
        FROM runs AS document JOIN runs AS item USING (passage)
        WHERE item.is_item AND NOT document.is_item GROUP BY document.row_no
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit,
           coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""
