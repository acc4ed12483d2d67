WITH pairs AS (
  SELECT ad_id, crawled_at, count(*) AS n,
    count(*) FILTER (WHERE epoch_us(crawled_at) - epoch_us(posted_at) > 2592000000000) AS late,
    count(*) FILTER (WHERE body IS NULL OR NOT regexp_matches(body, '[\p{L}\p{Nd}]')) AS empty_body
  FROM ad_posts GROUP BY ad_id, crawled_at),
firsts AS (SELECT ad_id, min(crawled_at) AS first_crawl FROM ad_posts GROUP BY ad_id)
SELECT CAST(timezone('UTC', p.crawled_at) AS DATE) AS day, sum(n)::BIGINT AS n_rows, count(DISTINCT p.ad_id)::BIGINT AS n_ads,
  sum(n - 1)::BIGINT AS copies, count(*) FILTER (WHERE p.crawled_at > f.first_crawl)::BIGINT AS reposts,
  sum(late)::BIGINT AS late, sum(empty_body)::BIGINT AS empty_body
FROM pairs p JOIN firsts f USING (ad_id) GROUP BY 1
