-- Keywords with every run of word characters fenced in as <run>. In a text fenced likewise, a whole-word match is a
-- plain substring.
SELECT *, '<' || regexp_replace(lower(keyword), '[^\p{L}\p{N}_]', '>\0<', 'g') || '>' AS fenced
FROM keyword_rules
