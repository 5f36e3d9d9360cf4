"""DuckDB reference SQL for the queries in ``scores``."""

from factloom.plans.shared_sql import VECTOR_CTES, l1, l2, residual_sql


def _scores_sql(model: str) -> str:
    return f"""
WITH {VECTOR_CTES}
SELECT h, r, t, {l1("d")} AS l1, {l2("d")} AS l2
FROM (SELECT h, r, t, {residual_sql(model)} AS d
      FROM (SELECT DISTINCT h, r, t FROM train_triples)
      JOIN entities head ON head.id = h JOIN entities tail ON tail.id = t JOIN relations relation ON relation.id = r)
WHERE d[1] IS NOT NULL"""


SCORE_TRANSLATION = _scores_sql("translation")
SCORE_HYPERPLANE = _scores_sql("hyperplane")
SCORE_MATRIX = _scores_sql("matrix")
SCORE_TRANSFER = _scores_sql("transfer")

LEAST_PLAUSIBLE_TRIPLES = f"""
SELECT r, (row_number() OVER (PARTITION BY r ORDER BY l1 DESC, h, t))::INTEGER AS position,
    heads.name AS head, relation_names.name AS relation, tails.name AS tail, l1 AS score
FROM ({SCORE_TRANSLATION})
JOIN entity_names heads ON heads.entity_id = h JOIN entity_names tails ON tails.entity_id = t
JOIN relation_names ON relation_id = r
QUALIFY position <= 10"""

_PAIRS_WITH_VECTORS = """example_pairs
    JOIN entities head ON head.id = h JOIN entities tail ON tail.id = t JOIN relations relation ON relation.id = r
    JOIN entities false_head ON false_head.id = nh JOIN entities false_tail ON false_tail.id = nt"""


def _loss_terms_sql(model: str) -> str:
    negative_residual = residual_sql(model, head="false_head", tail="false_tail")
    return f"""
    SELECT '{model}' AS model, batch_no, {l1(residual_sql(model))} - {l1(negative_residual)} + 1 AS term FROM {_PAIRS_WITH_VECTORS}
    UNION ALL SELECT '{model}', batch_no, NULL FROM example_pairs"""


BATCH_LOSSES = f"""
WITH {VECTOR_CTES}
SELECT model, batch_no, count(term) AS pairs, sum(if(term > 0, term, 0)) AS loss
FROM ({" UNION ALL ".join(map(_loss_terms_sql, ("translation", "hyperplane", "matrix", "transfer")))})
GROUP BY ALL"""

SUMMED_GRADIENTS = f"""
WITH {VECTOR_CTES},
misses AS (
    SELECT batch_no, h, r, t, nh, nt, {residual_sql("translation")} AS a,
        {residual_sql("translation", head="false_head", tail="false_tail")} AS b
    FROM {_PAIRS_WITH_VECTORS}),
active AS (
    SELECT * EXCLUDE (a, b), unnest(range(100)) AS i, unnest(a) AS x, unnest(b) AS y
    FROM misses WHERE list_dot_product(a, a) - list_dot_product(b, b) + 1 >= 0),
summed AS (
    SELECT batch_no, param, id, i, sum(g) AS g
    FROM (SELECT batch_no, 'relation' AS param, r AS id, i, 2 * x - 2 * y AS g FROM active
          UNION ALL
          SELECT batch_no, 'entity', unnest([h, t, nh, nt]), i, unnest([2 * x, -2 * x, -2 * y, 2 * y]) FROM active)
    GROUP BY ALL)
SELECT batch_no, param, id, list(g ORDER BY i) AS grad FROM summed GROUP BY ALL"""

NORMALIZE_VECTORS = f"""
SELECT param, id, l1, l2, list_transform(vals, lambda x: x / sqrt(greatest(l2, 1e-12))) AS unit
FROM (SELECT *, {l1("vals")} AS l1, {l2("vals")} AS l2
      FROM (SELECT 'entity' AS param, entity_id AS id, vec::DOUBLE[] AS vals FROM entity_params
            UNION ALL SELECT 'normal', relation_id, normal::DOUBLE[] FROM relation_params)
      WHERE len(vals) = 100 AND len(list_filter(vals, lambda x: isfinite(x))) = 100)"""
