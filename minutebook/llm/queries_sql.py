"""DuckDB SQL reference implementation of ``quality_verdicts``, used for comparison in tests."""

from minutebook.llm.quality_rules import INSULTS

_RULE_RESULTS_SQL = rf"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM parts)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS repeated
        FROM (FROM windows WHERE three IS NOT NULL
              QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
        GROUP BY 1)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '(?i)\b({"|".join(INSULTS)})\b')) AS n_insults,
           (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT
           + 4 * (10 * n_symbols > n_words)::INT + 8 * (2 * n_dup_lines > n_lines)::INT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::INT
           + 32 * (5 * n_capitals > 2 * word_chars)::INT
           + 64 * (5 * n_letters < 3 * word_chars)::INT + 128 * (n_insults > 0)::INT AS failure_bits
    FROM parts LEFT JOIN repeats USING (doc_id)"""

QUALITY_VERDICTS = f"""
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           failure_bits & 3 <> 0 AS base_failed, failure_bits & 127 = 0 AS kept,
           2 AS policy_version, n_lines, n_capitals, n_letters, n_insults, failure_bits
    FROM ({_RULE_RESULTS_SQL})"""
