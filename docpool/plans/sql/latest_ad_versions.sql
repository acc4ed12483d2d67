SELECT ad_id, advertiser_id, category, lang, title, body, posted_at, crawled_at
FROM ad_posts
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY crawled_at DESC) = 1
