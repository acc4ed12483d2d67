WITH used AS (SELECT label, embedding FROM embeddings WHERE embedding IS NOT NULL),
elems AS (SELECT label, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS j FROM used),
sums AS (SELECT label, j, sum(x) AS s FROM elems GROUP BY ALL),
vecs AS (SELECT label, list(s ORDER BY j) AS vec FROM sums GROUP BY ALL),
groups AS (SELECT label, count(embedding)::BIGINT AS n FROM embeddings GROUP BY ALL)
SELECT g.label, g.n, CASE WHEN g.n > 0 THEN v.vec END AS vec
FROM groups g LEFT JOIN vecs v ON g.label IS NOT DISTINCT FROM v.label
