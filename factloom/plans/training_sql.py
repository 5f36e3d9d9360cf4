"""DuckDB SQL equivalents of the queries in ``training``."""

from factloom.plans.scores_sql import SUMMED_GRADIENTS
from factloom.plans.shared_sql import VECTOR_CTES

STEP_TRANSLATION_SQUARED = f"""
WITH {VECTOR_CTES},
gradients AS (SELECT param, id, list(grad) AS grads FROM ({SUMMED_GRADIENTS}) GROUP BY ALL)
SELECT param, id,
    list_transform(vec, lambda x, i: x - 0.001 * coalesce(list_sum(list_transform(grads, lambda g: g[i])), 0)) AS vals
FROM (SELECT 'entity' AS param, id, vec FROM entities UNION ALL SELECT 'relation', id, vec FROM relations)
LEFT JOIN gradients USING (param, id)"""
