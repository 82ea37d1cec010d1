"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = r"""
    SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
    FROM (
        SELECT doc_id, bare, count(*) OVER (PARTITION BY bare) AS group_size,
               first_value(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS keep_id
        FROM (SELECT doc_id, length(coalesce(text, '')) AS chars,
                     regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
              FROM documents))"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT *, if(payload_bytes >= 100,
                     nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id),
                     NULL) AS refers_to
        FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                     sha256(coalesce(html, '')) AS payload_digest
              FROM pages))"""

NEAR_COPIES = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               len(words) AS n_words
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 3, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, n_shingles, min(reached) AS component_id
    FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""
