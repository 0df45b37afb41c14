WITH bins AS (
    SELECT (2 ** power)::BIGINT AS bin_start, (2 ** (power + 1))::BIGINT - 1 AS bin_end FROM range(31) t(power)
    UNION ALL SELECT NULL, 0
)
SELECT g.grade_label, g.grade_value, b.bin_start, b.bin_end, count(*) AS cards
FROM populations p
JOIN grades g ON g.id = p.grade_id
JOIN bins b ON p.count BETWEEN coalesce(b.bin_start, p.count) AND b.bin_end
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
GROUP BY ALL
ORDER BY g.grade_value DESC NULLS LAST, g.grade_label, b.bin_end
