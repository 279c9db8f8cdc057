"""Brute-force reference implementations of three of the queries in DuckDB SQL."""

TOP_INNER_PRODUCTS_SQL = """
WITH weights AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, sum(q.weight * d.weight)::BIGINT AS score
    FROM weights q JOIN weights d ON q.term = d.term AND q.vec_id <> d.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), commons AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other, a.size + b.size = 2 * common AS is_equal
    FROM commons JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id)
           AS representative
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)',
                                   ['host', 'path', 'query']) AS part
    FROM pages
), addresses AS (
    SELECT page_id,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path, part.query AS query
    FROM parts
), sites(action, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(pattern, regex) AS (
    VALUES ('||ads.', '^([^/?]*\.)?ads\.'), ('||adserver.', '^([^/?]*\.)?adserver\.'),
           ('/wp-login.php^', '/wp-login\.php([^\w.%-]|$)'), ('/wp-admin/', '/wp-admin/'),
           ('/login^', '/login([^\w.%-]|$)'), ('/signup^', '/signup([^\w.%-]|$)'),
           ('/cart^', '/cart([^\w.%-]|$)'), ('/checkout^', '/checkout([^\w.%-]|$)'),
           ('^sessionid=', '[^\w.%-]sessionid='), ('^replytocom=', '[^\w.%-]replytocom='),
           ('/banners/*.gif^', '(?s)/banners/.*\.gif([^\w.%-]|$)'),
           ('.exe|', '\.exe$'), ('.apk|', '\.apk$')
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(action, if(patterns.pattern IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, patterns.pattern, NULL) AS pattern
FROM addresses
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns ON regexp_matches(host || path || query, regex)
QUALIFY 1 = row_number() OVER (
    PARTITION BY page_id
    ORDER BY length(site || prefix) DESC, length(patterns.pattern) DESC, patterns.pattern DESC)
"""
