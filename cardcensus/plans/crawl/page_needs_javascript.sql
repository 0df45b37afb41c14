SELECT DISTINCT fetch_id, length(html) < 1000 AS too_short,
       len(list_filter(
           ['<script[^>]*>.*?</script>', 'ng-', 'v-', 'data-react', '__NEXT_DATA__', 'window\.__INITIAL_STATE__',
            '<noscript>', 'class="loading"', 'id="app"'],
           lambda pattern: regexp_matches(html, pattern, 'is')))::INT AS signals,
       regexp_matches(html, '<table[^>]*>.*?</table>|<div[^>]*class="[^"]*card[^"]*"[^>]*>|<ul[^>]*>.*?</ul>', 'is')
           AS has_content,
       too_short OR signals > 0 OR NOT has_content AS needs_js
FROM page_fetches
WHERE html IS NOT NULL
