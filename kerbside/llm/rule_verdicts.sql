WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), phrases AS (
    SELECT row_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed_words WINDOW in_text AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY ALL
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([1 FOR line IN lines
                  IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•][\x20\x09-\x0D]')]) AS n_bullets,
           len([1 FOR line IN lines
                  IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM docs LEFT JOIN covered USING (row_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
              + 4 * (100 * n_symbols > 25 * n_words)::BIGINT
              + 8 * (100 * n_non_letters > 50 * word_chars)::BIGINT
              + 16 * (100 * n_capitals > 60 * (word_chars - n_non_letters))::BIGINT
              + 32 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::BIGINT
              + 64 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
              + 128 * (100 * n_bullets > 90 * n_lines)::BIGINT
              + 256 * (100 * n_ellipses > 30 * n_lines)::BIGINT
              + 512 * (n_words > 100000)::BIGINT AS failure_bits,
           CASE failure_bits & 63
               WHEN 1 THEN 'too_few_words' WHEN 2 THEN 'repeated_phrases' WHEN 4 THEN 'many_symbols'
               WHEN 8 THEN 'few_letters' WHEN 16 THEN 'shouting' WHEN 32 THEN 'odd_word_length'
           END AS decisive_rule
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 <> 0 AS base_failed, failure_bits & 63 = 0 AS kept,
       failure_bits, 2 AS policy_version, decisive_rule,
       nullif(count(decisive_rule) OVER (PARTITION BY decisive_rule), 0) AS gained_without_rule
FROM ledger
