WITH requests AS (
    SELECT DISTINCT fetch_id, crawl_id, url, requested_at,
           length(html) < 1000
           OR regexp_matches(html, '<script[^>]*>.*?</script>|ng-|v-|data-react|__NEXT_DATA__'
                                   || '|window\.__INITIAL_STATE__|<noscript>|class="loading"|id="app"', 'is')
           OR NOT regexp_matches(
               html, '<table[^>]*>.*?</table>|<div[^>]*class="[^"]*card[^"]*"[^>]*>|<ul[^>]*>.*?</ul>', 'is'
           ) AS needs_js
    FROM page_fetches
), reasoned AS (
    SELECT *, CASE WHEN bool_or(needs_js) OVER earlier THEN 'known' WHEN needs_js IS NULL THEN 'fallback'
                   WHEN needs_js THEN 'detected' ELSE 'plain' END AS reason
    FROM requests
    WINDOW earlier AS (
        PARTITION BY crawl_id, url ORDER BY requested_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT fetch_id, crawl_id, url, if(reason = 'plain', 'static', 'render') AS route, reason,
       count(*) FILTER (reason = 'detected') OVER (PARTITION BY crawl_id) AS js_urls
FROM reasoned
