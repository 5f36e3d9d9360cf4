"""DuckDB reference SQL for the queries in ``exchange``."""

from factloom.plans.shared_sql import BUNDLE_RECORD_CTES
from factloom.plans.training_data_sql import DECODE_TRIPLES

VALIDATE_TRAINING_FILES = f"""
WITH {BUNDLE_RECORD_CTES},
checked AS (
    SELECT bundle_id, file_name, line_no,
        count(*) OVER (PARTITION BY bundle_id, kind, name) > 1 OR count(*) OVER (PARTITION BY bundle_id, kind, id) > 1
            OR id >= count(*) OVER (PARTITION BY bundle_id, kind) AS faulty
    FROM entries
    UNION ALL
    SELECT bundle_id, file_name, line_no,
        NOT (EXISTS (FROM entries e WHERE e.bundle_id = l.bundle_id AND kind = 'entity' AND id = h)
            AND EXISTS (FROM entries e WHERE e.bundle_id = l.bundle_id AND kind = 'entity' AND id = t)
            AND EXISTS (FROM entries e WHERE e.bundle_id = l.bundle_id AND kind = 'relation' AND id = r))
    FROM triple_lines l),
counted AS (
    SELECT bundle_id, file_name, max(n[1]) FILTER (line_no = 1 AND len(n) = 1) AS declared, count(faulty) AS records,
        count(*) - records - (declared IS NOT NULL)::INTEGER AS bad_lines, count(*) FILTER (faulty) AS faults
    FROM numbers LEFT JOIN checked USING (bundle_id, file_name, line_no)
    WHERE file_name IN ('entity2id.txt', 'relation2id.txt', 'triple2id.txt') GROUP BY bundle_id, file_name)
SELECT *, declared IS NOT DISTINCT FROM records AND bad_lines = 0 AND faults = 0 AS ok FROM counted"""

MERGE_BUNDLES = f"""
WITH {BUNDLE_RECORD_CTES},
stated AS (SELECT bundle_id, kind, id, arg_max(name, line_no) AS name FROM entries GROUP BY ALL),
facts AS (
    SELECT a.name AS head, b.name AS relation, c.name AS tail, l.bundle_id
    FROM triple_lines l
    JOIN stated a ON a.bundle_id = l.bundle_id AND a.kind = 'entity' AND a.id = h
    JOIN stated b ON b.bundle_id = l.bundle_id AND b.kind = 'relation' AND b.id = r
    JOIN stated c ON c.bundle_id = l.bundle_id AND c.kind = 'entity' AND c.id = t
    WHERE file_name = 'triple2id.txt'
    UNION ALL
    SELECT head, relation, tail, NULL FROM ({DECODE_TRIPLES}) WHERE head || relation || tail IS NOT NULL)
SELECT head, relation, tail, count(DISTINCT bundle_id) AS bundles, count(bundle_id) = count(*) AS inserted
FROM facts GROUP BY ALL"""

EXPORT_TRAINING_FILES = """
WITH entity_ids AS (SELECT *, row_number() OVER (ORDER BY entity_id) - 1 AS id FROM entity_names),
relation_ids AS (SELECT *, row_number() OVER (ORDER BY relation_id) - 1 AS id FROM relation_names),
body AS (
    SELECT 'entity2id.txt' AS file_name, id + 2 AS line_no, concat_ws(chr(9), name, id) AS line FROM entity_ids
    UNION ALL SELECT 'relation2id.txt', id + 2, concat_ws(chr(9), name, id) FROM relation_ids
    UNION ALL
    SELECT 'triple2id.txt', row_number() OVER (ORDER BY a.id, b.id, c.id) + 1, concat_ws(' ', a.id, c.id, b.id)
    FROM train_triples
    JOIN entity_ids a ON a.entity_id = h JOIN relation_ids b ON relation_id = r JOIN entity_ids c ON c.entity_id = t)
SELECT * FROM body
UNION ALL
SELECT file_name, 1, count(line)::VARCHAR
FROM (SELECT unnest(['entity2id.txt', 'relation2id.txt', 'triple2id.txt']) AS file_name)
LEFT JOIN body USING (file_name) GROUP BY file_name"""

SAVE_AND_RESTORE_MODEL = """
SELECT param, id, vals::DOUBLE[] AS vals
FROM (SELECT 'entity' AS param, entity_id AS id, vec AS vals FROM entity_params
      UNION ALL SELECT 'entity_transfer', entity_id, transfer FROM entity_params
      UNION ALL SELECT 'relation', relation_id, vec FROM relation_params
      UNION ALL SELECT 'normal', relation_id, normal FROM relation_params
      UNION ALL SELECT 'relation_transfer', relation_id, transfer FROM relation_params
      UNION ALL SELECT 'matrix', relation_id, matrix FROM relation_params)
WHERE len(vals) = if(param = 'matrix', 10000, 100) AND len(list_filter(vals, lambda x: isfinite(x))) = len(vals)"""
