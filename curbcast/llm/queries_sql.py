"""DuckDB equivalents of the parts of `queries` that can be expressed in SQL."""

_WORDS_CTE = r"""
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)"""


def _covered_words_cte(width: int, partition_by: str) -> str:
    """Build CTEs for the word positions in `width`-word windows repeated within a `partition_by` group."""
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN 0 PRECEDING AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {width}
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + {width})) AS place, true AS is_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)
)"""


REPEATED_PASSAGE_REMOVALS_SQL = f"""
WITH {_WORDS_CTE}, {_covered_words_cte(35, "phrase")}
SELECT doc_id, count(word) AS n_words, count(is_covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_covered IS NULL), ''))
        AS kept_sha256
FROM texts LEFT JOIN placed USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

QUALITY_STATISTICS_SQL = rf"""
WITH {_WORDS_CTE}, {_covered_words_cte(8, "doc_id, phrase")},
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        (SELECT count(*) FROM covered WHERE covered.doc_id = worded.doc_id) AS n_repeat_words
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined
"""
