SELECT *, continent IS NULL AS is_rollup FROM cases
