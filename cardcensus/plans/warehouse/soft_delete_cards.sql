WITH recent AS (
    SELECT id FROM snapshots WHERE captured_at >= (SELECT max(captured_at) FROM snapshots WHERE is_complete)
), decided AS (
    SELECT card_uid, is_active AS was_active, updated_at,
           if(EXISTS (FROM recent),
              card_uid IN (SELECT card_uid FROM populations WHERE snapshot_id IN (FROM recent)),
              is_active) AS now_active
    FROM cards
)
SELECT card_uid, now_active AS is_active,
       CASE WHEN now_active = was_active THEN 'unchanged' WHEN now_active THEN 'reactivated'
            ELSE 'deactivated' END AS action,
       if(now_active = was_active, updated_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS updated_at
FROM decided
