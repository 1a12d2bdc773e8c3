WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(len(words) - 4)) AS start,
            unnest([words[i + 1:i + 5] FOR i IN range(len(words) - 4)]) AS passage
        FROM parts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word FROM repeated)
    GROUP BY doc_id
), ledger AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(whole, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
        len(regexp_extract_all(whole, '\p{Lu}')) AS n_upper,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        if(n_words < 10, 1, 0)::BIGINT
            + if(100 * n_repeat_words > 20 * n_words, 2, 0)
            + if(100 * n_dup_lines > 30 * len(lines), 4, 0)
            + if(100 * n_symbols > 10 * n_words, 8, 0)
            + if(100 * n_letters < 60 * word_chars, 16, 0)
            + if(100 * n_upper > 50 * n_letters, 32, 0)
            + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 64, 0)
            + if(n_words > 100000, 128, 0) AS failure_bits
    FROM parts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 <> 0 AS base_failed,
    failure_bits & 43 = 0 AND bit_count(failure_bits) <= 1 AS kept,
    failure_bits, '2' AS policy_version
FROM ledger
