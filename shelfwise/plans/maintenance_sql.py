"""Reference SQL (DuckDB dialect) for the maintenance jobs."""

PAGE_FIELDS_SQL = r"""
SELECT page_id,
  CASE WHEN regexp_matches(coalesce(html, ''), '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>')
       THEN regexp_replace(regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1), '^\s+|\s+$', '', 'g') END AS title,
  CASE WHEN regexp_matches(coalesce(html, ''), '(?is)<h1(?:\s[^>]*)?>(.*?)</h1\s*>')
       THEN regexp_replace(regexp_extract(html, '(?is)<h1(?:\s[^>]*)?>(.*?)</h1\s*>', 1), '^\s+|\s+$', '', 'g') END AS h1,
  list_transform(regexp_extract_all(coalesce(html, ''), '(?is)<li(?:\s[^>]*)?>(.*?)</li\s*>', 1),
                 lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS items
FROM pages
"""
