"""DuckDB reference SQL for the feature search, scoring every (search text, feature name) pair."""

_WORDS = "array_to_string(list_sort(regexp_extract_all({}, '[^ _]+')), ' ')"

FEATURE_MATCHES = f"""
    WITH names AS (
        SELECT list({{feature_no: feature_no, feature_name: feature_name}}) AS entries
        FROM feature_catalog
        WHERE feature_table = (SELECT arg_min(feature_table, feature_no) FROM feature_catalog)),
    pairs AS (
        SELECT *, lower(search_text) AS a, lower(feature_name) AS b,
               coalesce({_WORDS.format("a")}, '') AS a_words,
               coalesce({_WORDS.format("b")}, '') AS b_words,
               string_split(a || b || ' ', '') AS letters
        FROM (SELECT search_text, unnest((SELECT entries FROM names), recursive := true)
              FROM (SELECT DISTINCT search_text FROM search_requests WHERE search_text <> ''))),
    -- DuckDB measures edit distance in bytes, so each pair is respelled in one-byte letters.
    spelled AS (
        SELECT search_text, feature_no, feature_name,
               array_to_string(list_sort(list_distinct(letters)), '') AS used,
               array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '')
                   AS plain,
               translate(if(length(a) <= length(b), a, b), used, plain) AS short,
               translate(if(length(a) <= length(b), b, a), used, plain) AS long,
               translate(a_words, used, plain) AS x, translate(b_words, used, plain) AS y
        FROM pairs),
    scored AS MATERIALIZED (
        SELECT search_text, feature_no, feature_name, greatest(length(x), length(y)) AS n,
               greatest(
                   100 * (length(long) - levenshtein(short, long)) / length(long),
                   95 * (n - levenshtein(x, y)) / greatest(n, 1),
                   90 * (length(short) - list_min(list_transform(
                       range(length(long) - length(short) + 1),
                       lambda i: levenshtein(short, substring(long, i + 1, length(short))))))
                      / greatest(length(short), 1)) AS found
        FROM spelled),
    kept AS (
        SELECT *, if(found >= 50, found, NULL) AS score FROM scored
        QUALIFY found >= 50
             OR search_text = 'all' AND max(found) OVER (PARTITION BY search_text) < 50)
    SELECT request_id, feature_no, feature_name, score,
           (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, feature_no))::INTEGER
               AS match_rank
    FROM search_requests JOIN kept USING (search_text)"""
