"""DuckDB SQL reference implementations of the corpus jobs with deterministic results."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^ \t-\r]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scores WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
starts AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS list FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(list[i:i + 2], ' ') FOR i IN range(1, greatest(len(list) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(list) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id
FROM sizes"""

LETTER_RUNS = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '[a-zÀ-ÿ]+')) AS word FROM documents"""

# Groups the spelling variants in an ``occurrences`` relation. Words at edit distance 1 are found by
# joining on the prefix and suffix that remain after deleting one character.
SPELLING_GROUPS = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences
    WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
gaps AS (
    SELECT word, left(word, place - 1) AS head, substring(word, place + 1) AS tail
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)),
shorter AS (
    SELECT gaps.word, words.word AS other FROM gaps JOIN words ON head || tail = words.word),
near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (head, tail) WHERE a.word != b.word
    UNION SELECT word, other FROM shorter
    UNION SELECT other, word FROM shorter),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other,
           max(n) AS other_n
    FROM near JOIN words ON other = words.word GROUP BY near.word),
forms AS (
    SELECT word, if(other_n >= 10 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(other_n >= 10 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
chains AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL
    SELECT chains.word, next, form FROM chains JOIN forms ON forms.word = next)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL"""

SPELLING_VARIANTS = f"WITH occurrences AS ({LETTER_RUNS}) FROM ({SPELLING_GROUPS})"
