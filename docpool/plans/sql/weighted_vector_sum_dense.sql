WITH used AS (SELECT advertiser_id, model_version, weight, vec FROM ad_vectors WHERE vec IS NOT NULL AND weight IS NOT NULL),
elems AS (SELECT advertiser_id, model_version, weight, unnest(vec) AS x, unnest(range(len(vec))) AS j FROM used),
sums AS (SELECT advertiser_id, model_version, j, sum(weight * x) AS s FROM elems GROUP BY ALL),
vecs AS (SELECT advertiser_id, model_version, list(s ORDER BY j) AS vec FROM sums GROUP BY ALL),
groups AS (SELECT advertiser_id, model_version, count(*) FILTER (WHERE vec IS NOT NULL AND weight IS NOT NULL)::BIGINT AS n_used FROM ad_vectors GROUP BY ALL)
SELECT g.advertiser_id, g.model_version, g.n_used, CASE WHEN g.n_used > 0 THEN v.vec END AS vec
FROM groups g LEFT JOIN vecs v ON g.advertiser_id = v.advertiser_id AND g.model_version IS NOT DISTINCT FROM v.model_version
