WITH places AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ') for i in range(1, len(words) - 1)]) AS phrase
    FROM document_words
), repeated AS (
    SELECT doc_id, start FROM places QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM repeated, range(3) AS steps (step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           length(regexp_replace(text, '[^A-Z]', '', 'g')) AS n_capitals,
           length(regexp_replace(text, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
           [line for line in string_split(text, chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM document_words LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 4 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * n_letters >= word_chars AND 2 * n_capitals <= n_letters AS kept
FROM measured
