"""DuckDB reference queries for the jobs that can be expressed in SQL. Written for clarity, not for scale."""

REPEATED_LINES_SQL = """
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
    FROM documents
), places AS (
    SELECT lang, words, generate_subscripts(words, 1) AS place FROM pieces
), counts AS (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS a
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM places)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND a >= 30
), contained AS (
    SELECT lang, array_to_string(words[part[1]:part[2]], ' ') AS phrase, max(a) AS longer
    FROM (SELECT *, unnest([[1, 2], [2, 3], [3, 4], [1, 3], [2, 4]]) AS part FROM candidates)
    WHERE part[2] <= size AND part[2] - part[1] + 1 < size
    GROUP BY ALL
), scored AS (
    SELECT
        cuts.lang, cuts.phrase, cuts.a, heads.a AS l, tails.a AS r,
        (2000000 * cuts.a::HUGEINT // (heads.a + tails.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) cuts
    JOIN counts heads ON heads.lang = cuts.lang AND heads.phrase = array_to_string(words[:k], ' ')
    JOIN counts tails ON tails.lang = cuts.lang AND tails.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
LEFT JOIN contained USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""

INFILL_EXAMPLES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('42:' || doc_id) AS digest FROM documents
), drawn AS (
    SELECT
        *,
        regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        len(units) AS n,
        [('0x' || digest[start:start + 7])::BIGINT FOR start IN [1, 9, 17, 25]] AS h
    FROM texts
), cut AS (
    SELECT
        *,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut,
        coalesce(array_to_string(units[:first_cut], ''), '') AS prefix,
        coalesce(array_to_string(units[first_cut + 1:second_cut], ''), '') AS middle,
        coalesce(array_to_string(units[second_cut + 1:], ''), '') AS suffix,
        CASE
            WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR doc_id IS NULL OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT
    doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE text
    END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
"""
