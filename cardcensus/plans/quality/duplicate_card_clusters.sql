WITH RECURSIVE marks AS (
    SELECT card_uid, 'url ' || nullif(detail_url, '') AS mark FROM cards
    UNION ALL SELECT card_uid, 'cert ' || nullif(regexp_replace(cert_number, '[^0-9]', '', 'g'), '') FROM cards
), reach AS (
    SELECT card_uid, card_uid AS other FROM cards
    UNION
    SELECT r.card_uid, b.card_uid FROM reach r JOIN marks a ON a.card_uid = r.other JOIN marks b ON b.mark = a.mark
)
SELECT card_uid, min(other) AS cluster_uid, count(*) AS cluster_size FROM reach GROUP BY card_uid
