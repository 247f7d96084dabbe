-- How far each source's words are from the other sources and from its language, over the table documents.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM docs),
terms AS (
    SELECT doc, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM words),
kept AS (
    SELECT lang, term, count(*) AS total FROM terms GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
languages AS (
    SELECT lang, count(*) AS n_terms, sum(total) AS lang_total FROM kept GROUP BY lang),
counts AS (
    SELECT lang, source, term, count(*) AS n FROM terms SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term),
sources AS (
    SELECT lang, source, coalesce(sum(n), 0) AS source_total
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY lang, source),
shares AS (
    SELECT lang, source, term, coalesce(n, 0) AS n,
           (1 + 1000000000 * (coalesce(n, 0) + 1)::HUGEINT // (source_total + n_terms)::HUGEINT) AS p,
           (1 + 1000000000 * (total + 1)::HUGEINT // (lang_total + n_terms)::HUGEINT) AS q
    FROM sources JOIN kept USING (lang) JOIN languages USING (lang) LEFT JOIN counts USING (lang, source, term)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((s.p - t.p) * (s.p - t.p) // t.p), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares s ON s.lang = a.lang AND s.source = a.source
    LEFT JOIN shares t ON t.lang = b.lang AND t.source = b.source AND t.term = s.term
    GROUP BY a.lang, a.source, b.source),
found AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 200
