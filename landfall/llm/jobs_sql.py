"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH components AS (
  SELECT vec_id, unnest(range(len(embedding))) AS place, unnest(embedding)::DOUBLE AS x
  FROM embeddings
), usable AS (
  SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), steps AS (
  SELECT vec_id, place, TRY_CAST(floor(64 * x) AS BIGINT) AS x
  FROM components JOIN usable USING (vec_id)
), scores AS (
  SELECT q.vec_id AS query_id, v.vec_id, sum(q.x * v.x)::BIGINT AS score
  FROM steps q JOIN steps v ON q.place = v.place AND q.vec_id != v.vec_id
  WHERE q.vec_id % 20 = 0
  GROUP BY q.vec_id, v.vec_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank
  FROM scores
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 20
"""

ARCHIVED_PAGES = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
  FROM pages
), digits AS (
  SELECT page_id, place,
         (('0x' || substr(hex, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31
           AS digit
  FROM payloads, range(32) places(place)
), digests AS (
  SELECT page_id,
         string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1), '' ORDER BY place)
           AS payload_digest
  FROM digits GROUP BY page_id
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads JOIN digests USING (page_id)
"""

PAGE_URL_VERDICTS = """
WITH rules(rule_host, rule_path, rule_verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
         ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
