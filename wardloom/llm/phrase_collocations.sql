WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
places AS (
    SELECT lang, unnest([words[place:place + 2] FOR place IN range(1, len(words) + 1)]) AS ahead
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)),
counts AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f FROM places, range(1, 4) sizes(size)
    WHERE size <= len(ahead) GROUP BY ALL),
cuts AS (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10),
scored AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r, (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
held AS (SELECT lang, unnest([words[:k], words[k + 1:]]) AS words, a AS longer FROM cuts)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM scored s JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM held h WHERE h.lang = s.lang AND h.words = s.words AND 100 * longer >= 50 * a)
QUALIFY rank <= 2000
