"""DuckDB SQL equivalents of a subset of ``queries``. They compare all pairs, so use them only on small tables."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM links UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id),
degrees AS (SELECT id, count(*) AS degree FROM links GROUP BY id)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),{_COMPONENTS_CTE}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN (components JOIN degrees USING (id)) ON id = vec_id"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle FROM placed
    WINDOW onward AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS overlap FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.id != b.id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.id, other FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       coalesce(degree, 0) AS n_links
FROM documents LEFT JOIN (sizes LEFT JOIN components USING (id) LEFT JOIN degrees USING (id)) ON id = doc_id"""
