"""DuckDB SQL equivalents of the deduplication reports, over ``documents`` with unique ids. See `panelmill.sql`."""

from string import ascii_lowercase, ascii_uppercase


def _split_words_sql(expr: str) -> str:
    return rf"SELECT doc_id, regexp_extract_all(coalesce({expr}, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 1] FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM ({_split_words_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")}) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

WORDS_AFTER_REMOVING_REPEATS = f"""
WITH places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
           unnest([words[i:i + 12] FOR i IN range(1, len(words) + 1)]) AS onward
    FROM ({_split_words_sql("text")})),
judged AS (SELECT *, len(onward) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY onward) AS repeats FROM places),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(onward[1], ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

BYTES_AFTER_REMOVING_REPEATS = """
WITH places AS (
    SELECT doc_id, place, bytes[place:place + 199] AS onward
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place FROM documents)),
repeated AS (SELECT onward FROM places WHERE octet_length(onward) = 200 GROUP BY ALL HAVING count(*) > 1),
judged AS (SELECT doc_id, place, hex(onward[1:1]) AS digits, onward IN (FROM repeated) AS repeats FROM places),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone FROM judged),
marked AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
