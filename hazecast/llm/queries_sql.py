"""Brute-force DuckDB SQL reference implementations of the similarity joins and passage deduplication, used in tests."""


def _components_sql(table: str, key: str) -> str:
    """Return CTEs that compute `component_id` and `n_links` per row of `table` from symmetric edges `links` (one, other)."""
    return f"""
        reachable(id, other) AS (
            SELECT {key}, {key} FROM {table}
            UNION
            SELECT id, links.other FROM reachable JOIN links ON reachable.other = links.one),
        components AS (
            SELECT id AS {key}, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = id) AS n_links
            FROM reachable GROUP BY id)"""


JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
    links AS (
        SELECT one, other FROM common JOIN sizes AS a ON one = a.doc_id JOIN sizes AS b ON other = b.doc_id
        WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
    {_components_sql("documents", "doc_id")}
    SELECT doc_id, n AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sizes JOIN components USING (doc_id)"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
            AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label)
        WHERE a.vec_id <> b.vec_id
            AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
    {_components_sql("embeddings", "vec_id")}
    SELECT vec_id, n_links, component_id, vec_id = component_id AS kept FROM components"""

DEDUPLICATED_PASSAGES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        QUALIFY count(*) OVER ahead = 50),
    repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    covered AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
        FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(remainder, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""
