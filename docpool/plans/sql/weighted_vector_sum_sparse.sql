WITH e AS (SELECT advertiser_id, unnest(tfidf) AS t FROM ad_weights),
sums AS (SELECT advertiser_id, t.idx AS idx, sum(t.weight) AS weight FROM e WHERE t.idx IS NOT NULL AND t.weight IS NOT NULL GROUP BY ALL),
prof AS (SELECT advertiser_id, list({'idx': idx, 'weight': weight} ORDER BY idx) AS profile FROM sums GROUP BY ALL),
groups AS (SELECT advertiser_id, count(tfidf)::BIGINT AS n_rows FROM ad_weights GROUP BY ALL)
SELECT g.advertiser_id, g.n_rows, coalesce(p.profile, []) AS profile FROM groups g LEFT JOIN prof p USING (advertiser_id)
