SELECT 'player' AS search, card_uid, player, cert_number, is_active FROM cards WHERE lower(player) = 'orvel tazkin'
UNION ALL
SELECT 'certificate', card_uid, player, cert_number, is_active FROM cards
WHERE regexp_replace(cert_number, '[^0-9]', '', 'g') = '12345'
