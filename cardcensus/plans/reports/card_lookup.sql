SELECT 'active_player' AS search, card_uid, player, cert_number, is_active
FROM cards WHERE is_active AND player LIKE '%Tazkin%'
UNION ALL
SELECT 'player_any_case', card_uid, player, cert_number, is_active
FROM cards WHERE lower(player) = lower('Orvel Tazkin')
UNION ALL
SELECT 'cert_digits', card_uid, player, cert_number, is_active
FROM cards WHERE regexp_replace(cert_number, '[^0-9]', '', 'g') = '12345'
