SELECT ad_id, list_transform((CASE WHEN body IS NULL THEN []::VARCHAR[] WHEN lower(replace(regexp_replace(regexp_replace(body, '\p{P}', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))) = '' THEN [''] WHEN regexp_replace(lower(replace(regexp_replace(regexp_replace(body, '\p{P}', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(lower(replace(regexp_replace(regexp_replace(body, '\p{P}', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END), lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN 'NUM' ELSE t END) AS words FROM ad_posts
