"""DuckDB SQL for the corpus queries that SQL can state. The tests compare the two."""

QUALITY_RULE_RESULTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, nullif(lower(trim(source)), '') AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER five AS words FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), twins AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, words) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM twins, range(5) steps(step) GROUP BY row_no
), counts AS (
    SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 5 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS rule_failed
    FROM split LEFT JOIN repeats USING (row_no)
), hosts AS (
    SELECT host, count(*) AS n_docs, avg(rule_failed::DOUBLE) AS rate FROM counts WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean, avg(1 / n_docs) AS noise,
        (var_pop(rate) / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
        CASE WHEN mean IN (0, 1) OR noise = 1 THEN 2
            WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 10000) ELSE 10000 END AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (rate * n_docs + mean * strength) / (n_docs + strength) AS shrunk,
        least(shrunk, rate) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT rule_failed AND rejected IS NOT TRUE AS kept, rule_failed, shrunk AS host_failure_rate,
    rejected IS TRUE AS host_rejected
FROM counts LEFT JOIN verdicts USING (host)
"""
