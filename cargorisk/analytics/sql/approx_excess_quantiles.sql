-- uses: stored_exposures
SELECT cargo_type_id, len(sorted) AS assessments,
       sorted[(len(sorted) * 50 + 99) // 100] AS p50,
       sorted[(len(sorted) * 90 + 99) // 100] AS p90,
       sorted[(len(sorted) * 99 + 99) // 100] AS p99
FROM (
    SELECT cargo_type_id, list_sort(list(temp_max_f - temp_limit)) AS sorted
    FROM stored_exposures WHERE temp_max_f - temp_limit IS NOT NULL GROUP BY ALL
)
