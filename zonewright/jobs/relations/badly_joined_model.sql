-- The models of the spec tables that have a join which cannot be run.
SELECT model_name FROM spec_sources
WHERE coalesce(joined_table_name, joined_table_alias, join_type, join_condition) IS NOT NULL
    AND (
        joined_table_name IS NULL OR join_condition IS NULL
        OR upper(coalesce(join_type, '')) NOT IN ('JOIN', 'INNER JOIN', 'LEFT JOIN', 'LEFT OUTER JOIN')
    )
