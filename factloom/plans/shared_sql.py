"""Common table expressions and SQL expressions shared by the DuckDB queries."""

_HEX = "[0-9a-fA-F]"
_NO_SURROGATE = f"(?:[0-9a-ce-fA-CE-F]{_HEX}{{3}}|[dD][0-7]{_HEX}{{2}})"
_ESCAPE = rf"""\\(?:[tbnrf"''\\]|(?:u|U0000){_NO_SURROGATE}|U(?:000[1-9a-fA-F]|0010){_HEX}{{4}})"""
_URI = r'<([^\x00-\x20<>"{}|^`\\]+)>'
_BLANK = "_:([A-Za-z0-9_-]+)"
_LITERAL = (
    rf'"((?:[^"\\\r\n]|{_ESCAPE})*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^{_URI})?'
)
_TERMS = [f"(?:{_URI}|{_BLANK})", _URI, f"(?:{_URI}|{_BLANK}|{_LITERAL})"]
_STATEMENT = r"[ \t]*".join(["^", *_TERMS, r"\.", r"(?:#[^\r\n]*)?$"])

# parsed: every dump line with its parse status; statements: the parsed triples;
# flush: the triples from lines that start with '<'.
PARSE_CTES = rf"""
matched AS (
    SELECT *, regexp_extract(line, '{_STATEMENT}',
        ['s_uri', 's_blank', 'p', 'o_uri', 'o_blank', 'body', 'tag', 'datatype']) AS m
    FROM dump_lines),
parsed AS (
    SELECT * EXCLUDE (m),
        CASE WHEN m.p <> '' THEN 'statement'
             WHEN line IS NULL OR regexp_matches(line, '^[ \t]*(#|$)') THEN 'skipped'
             ELSE 'malformed' END AS status,
        m.s_uri || m.s_blank AS s, if(m.s_uri <> '', 'uri', 'blank') AS s_kind, m.p AS p,
        m.o_uri || m.o_blank || coalesce(array_to_string(list_transform(
            regexp_extract_all(m.body, '[^\\]+|\\u.{{4}}|\\U.{{8}}|\\.'),
            lambda piece: CASE WHEN piece[1] <> '\' THEN piece
                WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
                ELSE translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
                END), ''), '') AS o,
        CASE WHEN m.o_uri <> '' THEN 'uri' WHEN m.o_blank <> '' THEN 'blank' ELSE 'literal' END AS o_kind,
        nullif(m.tag, '') AS o_lang, nullif(m.datatype, '') AS o_datatype
    FROM matched),
statements AS (SELECT * FROM parsed WHERE status = 'statement'),
flush AS (SELECT * FROM statements WHERE starts_with(line, '<'))"""

KNOWN_IDS_CONDITION = """h IN (SELECT entity_id FROM entity_names) AND t IN (SELECT entity_id FROM entity_names)
    AND r IN (SELECT relation_id FROM relation_names)"""

VALID_TRIPLES_CTE = (
    f"valid AS (SELECT h, r, t FROM train_triples WHERE {KNOWN_IDS_CONDITION})"
)

# entries and triple_lines: the records parsed from the bundles' dictionary files and triple files.
BUNDLE_RECORD_CTES = r"""
fields AS (SELECT *, regexp_extract_all(line, '[^ \t]+') AS f FROM bundle_lines),
numbers AS (
    SELECT *, list_transform(f, lambda x: if(regexp_full_match(x, '[0-9]{1,18}'), try_cast(x AS BIGINT), NULL)) AS n
    FROM fields),
entries AS (
    SELECT bundle_id, file_name, replace(file_name, '2id.txt', '') AS kind, line_no, f[1] AS name, n[2] AS id
    FROM numbers WHERE file_name IN ('entity2id.txt', 'relation2id.txt') AND len(n) = 2 AND n[2] IS NOT NULL),
triple_lines AS (
    SELECT bundle_id, file_name, line_no, n[1] AS h, n[3] AS r, n[2] AS t
    FROM numbers WHERE file_name IN ('triple2id.txt', 'test2id.txt') AND len(n) = 3 AND list_count(n) = 3)"""


def _usable(column: str, length: int = 100) -> str:
    finite_count = f"len(list_filter({column}, lambda x: isfinite(x)))"
    return f"CASE WHEN len({column}) = {length} AND {finite_count} = {length} THEN {column}::DOUBLE[] END AS {column}"


# entities and relations: the ids with a valid vec (expected length, all values finite).
# Their other arrays are null if invalid.
VECTOR_CTES = f"""
entities AS MATERIALIZED (
    SELECT * FROM (SELECT entity_id AS id, {_usable("vec")}, {_usable("transfer")} FROM entity_params)
    WHERE vec IS NOT NULL),
relations AS MATERIALIZED (
    SELECT * REPLACE (list_transform(range(100), lambda k: matrix[100 * k + 1 : 100 * k + 100]) AS matrix) FROM (
        SELECT relation_id AS id, {_usable("vec")}, {_usable("normal")}, {_usable("transfer")},
            {_usable("matrix", 10_000)}
        FROM relation_params)
    WHERE vec IS NOT NULL)"""


def residual_sql(
    model: str, head: str = "head", relation: str = "relation", tail: str = "tail"
) -> str:
    """Build SQL for a triple's residual vector under ``model`` from three table aliases. Null arrays yield nulls."""
    component = f"{head}.vec[i] + {relation}.vec[i] - {tail}.vec[i]"
    translation = f"list_transform(range(1, 101), lambda i: {component})"
    if model == "translation":
        return translation
    if model == "matrix":
        product = f"list_transform({relation}.matrix, lambda matrix_row: list_dot_product(matrix_row, v))"
        return f"list_transform([{translation}], lambda v: {product})[1]"
    if model == "hyperplane":
        direction = f"{relation}.normal"
        factor = f"""(list_dot_product({tail}.vec, {direction}) - list_dot_product({head}.vec, {direction}))
            / greatest(list_dot_product({direction}, {direction}), 1e-12)"""
    else:
        direction = f"{relation}.transfer"
        factor = f"list_dot_product({head}.vec, {head}.transfer) - list_dot_product({tail}.vec, {tail}.transfer)"
    projected = (
        f"list_transform(range(1, 101), lambda i: {component} + c * {direction}[i])"
    )
    return f"list_transform([{factor}], lambda c: {projected})[1]"


def l1(vector: str) -> str:
    """Build SQL for the L1 norm of a vector."""
    return f"list_sum(list_transform({vector}, lambda x: abs(x)))"


def l2(vector: str) -> str:
    """Build SQL for the squared L2 norm of a vector."""
    return f"list_sum(list_transform({vector}, lambda x: x * x))"
