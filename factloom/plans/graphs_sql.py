"""DuckDB reference SQL for the queries in ``graphs``."""

from factloom.plans.shared_sql import VALID_TRIPLES_CTE

TERM_GRAPH_WITHOUT_IDS = """
SELECT kind, value, tag, datatype, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree
FROM (SELECT s_kind AS kind, s AS value, '' AS tag, '' AS datatype, true AS leaves FROM stored_triples
      UNION ALL SELECT o_kind, o, coalesce(o_lang, ''), coalesce(o_datatype, ''), false FROM stored_triples)
GROUP BY ALL"""

_ITERATION_TEMPLATE = """
x{after} AS MATERIALIZED (
    SELECT entity_id, name, out_degree, 0.15 + 0.85 * coalesce(inflow, 0) AS x
    FROM x{before} LEFT JOIN (
        SELECT t, sum(x / out_degree) AS inflow
        FROM valid JOIN x{before} ON h = entity_id GROUP BY t) ON t = entity_id)"""

RANK_FIXED_ITERATIONS = f"""
WITH {VALID_TRIPLES_CTE},
x0 AS (
    SELECT entity_id, name, count(h) AS out_degree, 1::DOUBLE AS x
    FROM entity_names LEFT JOIN valid ON h = entity_id GROUP BY entity_id, name),
{",".join(_ITERATION_TEMPLATE.format(before=iteration, after=iteration + 1) for iteration in range(10))}
SELECT entity_id, name, out_degree, x / avg(x) OVER () AS rank FROM x10"""
