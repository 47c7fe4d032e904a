-- Every rule is tried on every page.
WITH split AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT
        *,
        CASE
            WHEN ends_with('.' || host, '.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN ends_with('.' || host, '.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN ends_with('.' || host, '.org') AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN ends_with('.' || host, '.net') AND path LIKE '/%' THEN 'net/'
        END AS rule,
        list_max([
            {'size': length(word), 'pattern': '*' || word || '*'}
            FOR word IN regexp_extract_all(host, '[a-z0-9]+')
            IF word IN ('ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx')
        ]).pattern AS keyword
    FROM split
)
SELECT
    page_id,
    host,
    path,
    rule,
    CASE
        WHEN rule IN ('example.net/en/', 'org/fr/') OR coalesce(rule, keyword) IS NULL THEN 'allow'
        ELSE 'block'
    END AS verdict,
    coalesce(rule, keyword) AS pattern
FROM matched
