SELECT g.grade_label, count(*) AS sample_size, avg(p.count) AS mean_population,
       stddev_samp(p.count) AS std_dev_population, median(p.count::DOUBLE) AS median_population,
       min(p.count) AS min_population, max(p.count) AS max_population
FROM populations p
JOIN grades g ON g.id = p.grade_id
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
GROUP BY ALL
ORDER BY mean_population DESC, g.grade_label
