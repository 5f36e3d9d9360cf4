"""DuckDB SQL equivalents of the queries in ``training_data``."""

from factloom.plans.shared_sql import KNOWN_IDS_CONDITION, VALID_TRIPLES_CTE

DECODE_TRIPLES = """
SELECT h, r, t, heads.name AS head, relation_names.name AS relation, tails.name AS tail
FROM train_triples
LEFT JOIN entity_names heads ON heads.entity_id = h
LEFT JOIN relation_names ON relation_id = r
LEFT JOIN entity_names tails ON tails.entity_id = t"""

TRAINING_TOTALS = f"""
WITH {VALID_TRIPLES_CTE}
SELECT (SELECT count(*) FROM entity_names) AS entities, (SELECT count(*) FROM relation_names) AS relations,
    count(*) AS triples, count(DISTINCT [h, r, t]) AS distinct_triples,
    (SELECT count(*) FROM train_triples) - count(*) AS invalid_rows, count(*) // 100 AS batch_size
FROM valid"""

ENTITY_FREQUENCY = f"""
WITH {VALID_TRIPLES_CTE}
SELECT *, as_head + as_tail AS freq
FROM (SELECT entity_id, name, (SELECT count(*) FROM valid WHERE h = entity_id) AS as_head,
          (SELECT count(*) FROM valid WHERE t = entity_id) AS as_tail
      FROM entity_names)"""

RELATION_STATISTICS = f"""
WITH {VALID_TRIPLES_CTE}
SELECT *, freq / nullif(heads, 0) AS tails_per_head, freq / nullif(tails, 0) AS heads_per_tail,
    heads / nullif(heads + tails, 0) AS p_tail
FROM (SELECT relation_id, count(h) AS freq, count(DISTINCT h) AS heads, count(DISTINCT t) AS tails
      FROM relation_names LEFT JOIN valid ON r = relation_id GROUP BY ALL)"""

SORTED_TRIPLES = f"""
WITH {VALID_TRIPLES_CTE}
SELECT h, r, t, count(*) AS copies,
    row_number() OVER (ORDER BY h, r, t) - 1 AS head_pos, row_number() OVER (ORDER BY t, r, h) - 1 AS tail_pos,
    row_number() OVER (PARTITION BY h, r ORDER BY t) - 1 AS nth_tail,
    row_number() OVER (PARTITION BY t, r ORDER BY h) - 1 AS nth_head
FROM valid GROUP BY h, r, t"""

_PARTNER_CTES = f"""{VALID_TRIPLES_CTE},
partners AS (
    SELECT side, anchor, r, list(DISTINCT partner) AS taken
    FROM (SELECT 'tail' AS side, h AS anchor, r, t AS partner FROM valid UNION ALL SELECT 'head', t, r, h FROM valid)
    GROUP BY ALL),
everyone AS (SELECT list(entity_id ORDER BY entity_id) AS ids FROM entity_names)"""

NEGATIVE_POOLS = f"""
WITH {_PARTNER_CTES}
SELECT side, anchor, r, len(taken) AS known, len(ids) - len(taken) AS pool,
    list_filter(ids[:len(taken) + 1], lambda e: NOT list_contains(taken, e))[1] AS first_free
FROM partners, everyone"""

NEGATIVES_BY_DRAW = f"""
WITH {_PARTNER_CTES},
tests AS (SELECT * FROM test_triples WHERE {KNOWN_IDS_CONDITION}),
pools AS (
    SELECT test_id, side, list_filter(ids, lambda e: NOT list_contains(coalesce(taken, []), e)) AS pool
    FROM (SELECT test_id, 'tail' AS side, h AS anchor, r FROM tests UNION ALL SELECT test_id, 'head', t, r FROM tests)
    LEFT JOIN partners USING (side, anchor, r), everyone),
picks AS (
    SELECT test_id, side, len(pool) AS size, pool[(test_id % nullif(size, 0) + size) % nullif(size, 0) + 1] AS pick
    FROM pools)
SELECT test_id, tails.size AS tail_pool, tails.pick AS nt, heads.size AS head_pool, heads.pick AS nh
FROM picks tails JOIN picks heads USING (test_id) WHERE tails.side = 'tail' AND heads.side = 'head'"""

AUDIT_EXAMPLE_PAIRS = f"""
SELECT pair_id, batch_no,
    CASE WHEN ({KNOWN_IDS_CONDITION} AND nh IN (SELECT entity_id FROM entity_names)
               AND nt IN (SELECT entity_id FROM entity_names)) IS NOT TRUE THEN 'unknown_id'
         WHEN NOT EXISTS (FROM train_triples f WHERE f.h = p.h AND f.r = p.r AND f.t = p.t) THEN 'unknown_positive'
         WHEN nh = h AND nt = t THEN 'unchanged'
         WHEN nh <> h AND nt <> t THEN 'both_changed'
         WHEN EXISTS (FROM train_triples f WHERE f.h = p.nh AND f.r = p.r AND f.t = p.nt) THEN 'false_negative'
         ELSE 'ok' END AS verdict
FROM example_pairs p"""
