SELECT ad_id, regexp_replace(body, '\p{P}', '', 'g') AS doc FROM ad_posts
