"""DuckDB reference SQL for the queries in ``evaluation``."""

from factloom.plans.shared_sql import (
    VALID_TRIPLES_CTE,
    VECTOR_CTES,
    l1,
    l2,
    residual_sql,
)

ENCODE_TEST_NAMES = """
SELECT line_id, coalesce(heads.entity_id, 0) AS h, coalesce(tails.entity_id, 0) AS t, coalesce(relation_id, 0) AS r,
    (3 - list_count([heads.entity_id, tails.entity_id, relation_id]))::INTEGER AS "unknown"
FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM test_lines)
LEFT JOIN entity_names heads ON heads.name = f[1]
LEFT JOIN entity_names tails ON tails.name = f[2]
LEFT JOIN relation_names ON relation_names.name = f[3]
WHERE len(f) = 3 AND NOT list_contains(f, '')"""


def _candidate_ranks_sql(
    test_table: str, score_expr: str = l1(residual_sql("translation"))
) -> str:
    """Build SQL for the ``score`` and ``position`` of every candidate relation ``q`` for each test triple."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY score, q) AS position,
        first(q) OVER (PARTITION BY test_id ORDER BY score, q) AS best
    FROM (SELECT test.*, relation.id AS q, {score_expr} AS score
          FROM {test_table} test JOIN entities head ON head.id = h JOIN entities tail ON tail.id = t, relations relation)
    WHERE score IS NOT NULL"""


_RANKS_CTE = (
    f"ranks AS (SELECT * FROM ({_candidate_ranks_sql('test_triples')}) WHERE q = r)"
)
_HIT_AGGREGATES = "count(*) AS tests, count(*) FILTER (position = 1) AS hits, 100 * hits / tests AS hit_rate"

NAMED_RANK_CTES = f"""{VECTOR_CTES},
encoded AS (SELECT line_id AS test_id, * FROM ({ENCODE_TEST_NAMES})),
ranks AS (SELECT * FROM ({_candidate_ranks_sql("encoded")}) WHERE q = r)"""

EVALUATE_NAMED_TESTS = f"""
WITH {NAMED_RANK_CTES}
SELECT policy, count(position) AS tests, (SELECT count(*) FROM test_lines) - tests AS skipped,
    count(*) FILTER (position = 1) AS hits, 100 * hits / nullif(tests, 0) AS hit_rate
FROM (SELECT unnest(['zero', 'drop']) AS policy) LEFT JOIN ranks ON policy = 'zero' OR "unknown" = 0
GROUP BY policy"""

PREDICT_RELATIONS = f"""
WITH {VECTOR_CTES}
SELECT test_id, position::INTEGER AS position, q AS relation_id, name, score
FROM ({_candidate_ranks_sql("test_triples")}) LEFT JOIN relation_names ON relation_names.relation_id = q
WHERE position <= 3"""

_FACTS_CTE = "facts AS (SELECT h, r, t FROM train_triples UNION SELECT h, r, t FROM test_triples)"

RANK_TRUE_RELATION = f"""
WITH {VECTOR_CTES}, {_FACTS_CTE}
SELECT test_id, score, position AS raw_rank,
    row_number() OVER (PARTITION BY test_id ORDER BY position) AS filtered_rank, best
FROM ({_candidate_ranks_sql("test_triples")}) c
WHERE q = r OR NOT EXISTS (FROM facts f WHERE f.h = c.h AND f.r = c.q AND f.t = c.t)
QUALIFY q = r"""

HITS_AT_K = f"""
WITH {VECTOR_CTES},
ranks AS (
    SELECT 'l1' AS norm, position FROM ({_candidate_ranks_sql("test_triples")}) WHERE q = r
    UNION ALL SELECT 'l2', position FROM ({_candidate_ranks_sql("test_triples", l2(residual_sql("translation")))}) WHERE q = r
    UNION ALL SELECT unnest(['l1', 'l2']), NULL)
SELECT norm, k::INTEGER AS k, count(position) AS tests, count(*) FILTER (position <= k) AS hits,
    100 * hits / nullif(tests, 0) AS hit_rate
FROM ranks, range(1, 11) cutoffs(k) GROUP BY norm, k"""

HITS_BY_RELATION = f"""
WITH {VECTOR_CTES}, {_RANKS_CTE},
mistakes AS (
    SELECT r, best AS mistaken_for FROM ranks WHERE position > 1 GROUP BY r, best
    QUALIFY row_number() OVER (PARTITION BY r ORDER BY count(*) DESC, best) = 1)
SELECT * FROM (SELECT r, {_HIT_AGGREGATES}, avg(position) AS mean_rank FROM ranks GROUP BY r) LEFT JOIN mistakes USING (r)"""

HITS_BY_ENTITY_FREQUENCY = f"""
WITH {VECTOR_CTES}, {_RANKS_CTE}, {VALID_TRIPLES_CTE},
bands AS (SELECT id, length(count(*)::VARCHAR) AS digits FROM (SELECT unnest([h, t]) AS id FROM valid) GROUP BY id)
SELECT least(coalesce(a.digits, 0), coalesce(b.digits, 0))::INTEGER AS band, {_HIT_AGGREGATES}
FROM ranks LEFT JOIN bands a ON a.id = h LEFT JOIN bands b ON b.id = t GROUP BY band"""


def _ranks_with_tolerance_sql(model: str) -> str:
    return f"""
WITH {VECTOR_CTES}, scored AS MATERIALIZED ({_candidate_ranks_sql("test_triples", l1(residual_sql(model)))})
SELECT test_id, own.score, 1 + count(*) FILTER (
    own.score - other.score > 1e-9 OR (abs(own.score - other.score) <= 1e-9 AND other.q < own.q)) AS rank
FROM scored own JOIN scored other USING (test_id) WHERE own.q = own.r GROUP BY ALL"""


EVALUATE_HYPERPLANE = _ranks_with_tolerance_sql("hyperplane")
EVALUATE_MATRIX = _ranks_with_tolerance_sql("matrix")
EVALUATE_TRANSFER = _ranks_with_tolerance_sql("transfer")

RANK_TRUE_ENTITIES = f"""
WITH {VECTOR_CTES}, {_FACTS_CTE},
scored AS (
    SELECT test_id, candidate.id, r, unnest(['tail', 'head']) AS side, unnest([t, h]) AS truth,
        unnest([h, candidate.id]) AS new_h, unnest([candidate.id, t]) AS new_t,
        unnest([{l1(residual_sql("translation", tail="candidate"))}, {l1(residual_sql("translation", head="candidate"))}]) AS score
    FROM test_triples
    JOIN entities head ON head.id = h JOIN entities tail ON tail.id = t JOIN relations relation ON relation.id = r,
    entities candidate)
SELECT test_id, side, row_number() OVER ranking AS raw_rank,
    count(*) FILTER (f.h IS NULL OR id = truth) OVER ranking AS filtered_rank
FROM scored LEFT JOIN facts f ON f.h = new_h AND f.r = scored.r AND f.t = new_t
WINDOW ranking AS (PARTITION BY test_id, side ORDER BY score, id)
QUALIFY id = truth"""

LINK_PREDICTION_BY_CATEGORY = f"""
WITH {VALID_TRIPLES_CTE},
categories AS (
    SELECT r, if(count(*) / count(DISTINCT t) < 1.5, '1', 'N') || '-'
        || if(count(*) / count(DISTINCT h) < 1.5, '1', 'N') AS label
    FROM (SELECT DISTINCT * FROM valid) GROUP BY r)
SELECT coalesce(label, 'unseen') AS category, side, count(*) AS tests, avg(filtered_rank) AS mean_rank,
    avg(1 / filtered_rank) AS mean_reciprocal_rank, 100 * count(*) FILTER (filtered_rank <= 10) / count(*) AS hit_rate
FROM ({RANK_TRUE_ENTITIES}) JOIN test_triples USING (test_id) LEFT JOIN categories USING (r) GROUP BY ALL"""

CLASSIFY_TRIPLES = f"""
WITH {VECTOR_CTES},
triples AS (
    SELECT pair_id AS key, r, unnest([h, nh]) AS h, unnest([t, nt]) AS t, unnest([1, -1]) AS sign FROM example_pairs
    UNION ALL SELECT test_id, r, h, t, 0 FROM test_triples),
scored AS MATERIALIZED (
    SELECT key, r, sign, {l1(residual_sql("translation"))} AS score
    FROM triples
    JOIN entities head ON head.id = h JOIN entities tail ON tail.id = t JOIN relations relation ON relation.id = r),
examples AS (
    SELECT unnest([r, NULL]) AS r, score, sign
    FROM (SELECT * FROM scored WHERE sign <> 0 QUALIFY count(*) OVER (PARTITION BY key) = 2)),
gains AS (
    SELECT *, sum(sign) OVER (PARTITION BY r ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 FOLLOWING) gain
    FROM examples),
thresholds AS (SELECT r, first(score ORDER BY gain DESC, score) AS best FROM gains WHERE sign = 1 GROUP BY r)
SELECT *, score <= threshold + 1e-9 AS accepted FROM (
    SELECT key AS test_id, score, coalesce(best, (SELECT best FROM thresholds WHERE r IS NULL)) AS threshold
    FROM scored LEFT JOIN thresholds USING (r) WHERE sign = 0)"""
