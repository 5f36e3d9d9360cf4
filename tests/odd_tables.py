"""Small test tables covering edge cases. All names and malformed lines are synthetic.

Ids are non-contiguous, one is negative and one needs 44 bits. The data is skewed: one tail is linked to every
entity, another to all but one, and a third of the training rows are duplicates of a single triple.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

RAW_PROPERTY_NAMESPACE = "http://kb.example/property/"
ENTITY_IDS = [-7, *range(0, 420, 3), 9_000_000_000_001]
RELATION_IDS = [0, 2, 3, 5, 8, 13]
EVERYONES_TAIL = 3
NEARLY_EVERYONES_TAIL = 6
LEFT_OUT_HEAD = 300

# Maps each statement to its expected s, s_kind, p, o, o_kind, o_lang and o_datatype.
STATEMENTS = {
    "<a> <p> <b> .": ("a", "uri", "p", "b", "uri", None, None),
    "<a><p><A>.": ("a", "uri", "p", "A", "uri", None, None),
    "\t <in>\t<p>  <dented> . # note": ("in", "uri", "p", "dented", "uri", None, None),
    "_:x-1 <p> _:y_2.": ("x-1", "blank", "p", "y_2", "blank", None, None),
    "_:a<p><only-of-blank> .": ("a", "blank", "p", "only-of-blank", "uri", None, None),
    "<caf\u00e9> <p#x> <cafe\u0301> .#": (
        "caf\u00e9",
        "uri",
        "p#x",
        "cafe\u0301",
        "uri",
        None,
        None,
    ),
    "<\U0001f600> <p> <\uff21$1> .": (
        "\U0001f600",
        "uri",
        "p",
        "\uff21$1",
        "uri",
        None,
        None,
    ),
    '<lonely> <says> "" .': ("lonely", "uri", "says", "", "literal", None, None),
    '<a> <says> "x # <y> ."@en-GB .': (
        "a",
        "uri",
        "says",
        "x # <y> .",
        "literal",
        "en-GB",
        None,
    ),
    '<a> <says> "3"^^<int> .': ("a", "uri", "says", "3", "literal", None, "int"),
    '<a> <says> "raw\ttab\u2028$2" .': (
        "a",
        "uri",
        "says",
        "raw\ttab\u2028$2",
        "literal",
        None,
        None,
    ),
    r"""<a> <says> "\t\b\n\r\f\"\'\\n\\\\" .""": (
        "a",
        "uri",
        "says",
        "\t\b\n\r\f\"'\\n\\\\",
        "literal",
        None,
        None,
    ),
    r'<a> <says> "\u00e9\U0001F600\u005Cn" .': (
        "a",
        "uri",
        "says",
        "\u00e9\U0001f600\\n",
        "literal",
        None,
        None,
    ),
    '<a> <says> "\ufdd0\ufdd01\ufdd1" .': (
        "a",
        "uri",
        "says",
        "\ufdd0\ufdd01\ufdd1",
        "literal",
        None,
        None,
    ),
    r'<a> <says> "\uFEFF\u0000\uFFFE" .': (
        "a",
        "uri",
        "says",
        "\ufeff\0\ufffe",
        "literal",
        None,
        None,
    ),
    r'<a> <says> "\U0010FFFF" .': (
        "a",
        "uri",
        "says",
        "\U0010ffff",
        "literal",
        None,
        None,
    ),
    '<a> <says> "'
    + "x" * 40_000
    + '" .': ("a", "uri", "says", "x" * 40_000, "literal", None, None),
    '<a> <says> "'
    + r"\"" * 20_000
    + '" .': ("a", "uri", "says", '"' * 20_000, "literal", None, None),
}
SKIPPED = [None, "", " \t ", "# comment", "  #<a> <p> <b> .", "# two\nlines"]
MALFORMED = [
    "<a> <p> <b>",
    "<a> <p> <b> <c> .",
    "<a> <p> <b> . x",
    "<a> <p> <b> .\n",
    "<a> <p> <b> .\r",
    "\ufeff<a> <p> <b> .",
    "<a b> <p> <c> .",
    "<> <p> <b> .",
    "<a> <p> <b{> .",
    "<a> _:p <b> .",
    '"a" <p> <b> .',
    "<a> <p> 3 .",
    '<a> <p> "cut',
    '<a> <p> "two\nlines" .',
    '<a> <p> "x" @en .',
    '<a> <p> "x"@en- .',
    '<a> <p> "x"@en^^<int> .',
    r'<a> <p> "\x" .',
    r'<a> <p> "\u12" .',
    r'<a> <p> "\uD800" .',
    r'<a> <p> "\U0000DFFF" .',
    r'<a> <p> "\U00110000" .',
    "\n",
]

_TEXT = pa.string()
_ID = pa.int64()
_ARRAY = pa.list_(pa.float32())
_TIME = pa.timestamp("us")
_COLUMNS = {
    "dump_lines": dict(
        line_id=_ID,
        file_name=_TEXT,
        lang=_TEXT,
        dataset=_TEXT,
        fetched_at=_TIME,
        line=_TEXT,
    ),
    "stored_triples": dict.fromkeys(
        "lang dataset s s_kind p o o_kind o_lang o_datatype".split(), _TEXT
    ),
    "entity_names": dict(entity_id=_ID, name=_TEXT),
    "relation_names": dict(relation_id=_ID, name=_TEXT),
    "train_triples": dict(h=_ID, t=_ID, r=_ID),
    "example_pairs": dict(
        pair_id=_ID, batch_no=pa.int32(), h=_ID, t=_ID, r=_ID, nh=_ID, nt=_ID
    ),
    "test_triples": dict(test_id=_ID, h=_ID, t=_ID, r=_ID),
    "test_lines": dict(line_id=_ID, sent_at=_TIME, line=_TEXT),
    "entity_params": dict(entity_id=_ID, vec=_ARRAY, transfer=_ARRAY),
    "relation_params": dict(
        relation_id=_ID, vec=_ARRAY, normal=_ARRAY, transfer=_ARRAY, matrix=_ARRAY
    ),
    "bundle_lines": dict(bundle_id=_ID, file_name=_TEXT, line_no=_ID, line=_TEXT),
}


def write(output_dir, tables):
    """Write every table to ``output_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_tables():
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        **_generate_releases(rng),
        **_generate_training_data(rng),
        **_generate_parameters(rng),
        "bundle_lines": _generate_bundles(rng),
    }


def _random_timestamp(rng):
    """Return a random timestamp in a window spanning the Central European DST gap (02:00-03:00)."""
    return datetime(2024, 3, 31) + timedelta(seconds=rng.randrange(5 * 3600))


def _generate_releases(rng):
    def random_link():
        s, o = (f"http://kb.example/resource/{rng.randrange(25)}" for _ in range(2))
        return (
            s,
            "uri",
            rng.choice(["p", "q", f"{RAW_PROPERTY_NAMESPACE}x"]),
            rng.choice([o, o, "hub"]),
            "uri",
            None,
            None,
        )

    partitions = [("en", "links"), ("en", "a_b"), ("pt br", "links"), ("01", "types")]
    old_triples = [(*rng.choice(partitions), *random_link()) for _ in range(120)]
    new_lines = [
        (lang, dataset, f"<{s}> <{p}> <{o}> .")
        for lang, dataset, s, _, p, o, *_ in old_triples[:50] * 2
    ]
    new_lines += [
        (*rng.choice(partitions[:3]), "<{0}> <{2}> <{3}> .".format(*random_link()))
        for _ in range(80)
    ]
    namespace_lines = [
        f"<{RAW_PROPERTY_NAMESPACE}s> <p> <b> .",
        f"<a> <p> <{RAW_PROPERTY_NAMESPACE}o> .",
        f'<a> <p> "{RAW_PROPERTY_NAMESPACE}" .',
        f"<a> <p> <b> . #{RAW_PROPERTY_NAMESPACE}",
        f"#{RAW_PROPERTY_NAMESPACE}",
    ]
    cycle_lines = ["<l> <p> <l> .", "<m> <p> <n> .", "<n> <p> <m> .", "<a> <p> <m> ."]
    new_lines += [
        (*rng.choice(partitions[:2]), line)
        for line in [*STATEMENTS, *SKIPPED, *MALFORMED, *namespace_lines, *cycle_lines]
    ]
    new_lines += [
        ("xx", "labels", '<only> <says> "text" .'),
        ("yy", "labels", "# nothing else"),
    ]

    resource = "http://kb.example/resource/a/resource/b"
    old_triples += [
        ("en", dataset, *triple)
        for triple in list(STATEMENTS.values())[::2]
        for dataset in ("links", "a_b")
    ]
    lang_tags = ("en", "en-GB", "EN", "", None)
    old_triples += [
        ("en", "links", resource, "uri", "says", "b", "literal", tag, None)
        for tag in lang_tags
    ]
    old_triples += [
        ("", "links", *random_link()),
        ("en", "links", "b", "blank", "p", "b", "blank", None, None),
    ] * 2
    rng.shuffle(new_lines)
    dump_lines = [
        (
            5 * n - 20,
            f"{dataset}_{lang}.ttl",
            lang,
            dataset,
            _random_timestamp(rng),
            line,
        )
        for n, (lang, dataset, line) in enumerate(new_lines)
    ]
    return {"dump_lines": dump_lines, "stored_triples": old_triples}


def _generate_training_data(rng):
    def random_entity():
        return rng.choice(ENTITY_IDS)

    def random_triple():
        return random_entity(), random_entity(), rng.choice(RELATION_IDS[2:5])

    edge_cases = [
        (0, None, 2),
        (0, 3, None),
        (1, 3, 2),
        (0, 1, 2),
        (0, 3, 1),
        (0, 3, 14),
        (9, 9, 3),
    ]
    valid_triples = [random_triple() for _ in range(150)]
    train_triples = (
        valid_triples
        + [(h, EVERYONES_TAIL, 0) for h in ENTITY_IDS]
        + edge_cases
        + [(30, 33, 5)] * 220
    )
    train_triples += [
        (h, NEARLY_EVERYONES_TAIL, 2) for h in ENTITY_IDS if h != LEFT_OUT_HEAD
    ]
    train_triples += [(36, t, 3) for t in ENTITY_IDS[::2]]
    test_triples = (
        [random_triple() for _ in range(25)] + valid_triples[:5] * 2 + edge_cases
    )
    test_triples += [
        (30, EVERYONES_TAIL, 0),
        (30, NEARLY_EVERYONES_TAIL, 2),
        (36, 27, 3),
        (30, 33, 3),
        (24, 27, 13),
    ]
    test_triples += [(24, 3, 2)]
    pairs = [
        (h, t, r, *rng.choice([(h, random_entity()), (random_entity(), t)]))
        for h, t, r in rng.sample(train_triples, 120) + edge_cases
    ]
    pairs += [
        (30, 33, 5, 30, 33),
        (30, 33, 5, 33, 30),
        (30, 33, 5, None, 33),
        (30, 3, 0, 33, 3),
    ] * 2

    test_lines = [f"e{h}\te{t}\tr{r}" for h, t, r in test_triples]
    test_lines += [
        None,
        "",
        "e0\te3",
        "e0\t\tr2",
        "e0\te3\tr2\t",
        "e0\te3\tr2 ",
        "E0\te3\tr2",
        "e0 e3 r2",
    ]
    return {
        "entity_names": [(entity_id, f"e{entity_id}") for entity_id in ENTITY_IDS],
        "relation_names": [
            (relation_id, f"r{relation_id}") for relation_id in RELATION_IDS
        ],
        "train_triples": rng.sample(train_triples, len(train_triples)),
        "test_triples": [
            (7 * n - 50, *triple) for n, triple in enumerate(test_triples)
        ],
        "example_pairs": [(n, (-2, 0, 7)[n % 3], *pair) for n, pair in enumerate(pairs)]
        + [(-1, 4, 1, 1, 1, 1, 1)],
        "test_lines": [
            (3 * n, _random_timestamp(rng) if n % 9 else None, line)
            for n, line in enumerate(test_lines)
        ],
    }


def _random_array(rng, length=100):
    """Return random odd multiples of 1/1024, so sums are exact and no three values sum to zero."""
    return [(2 * rng.randrange(-40, 40) + 1) / 1024 for _ in range(length)]


def _generate_parameters(rng):
    entities = {
        entity_id: [_random_array(rng), _random_array(rng)]
        for entity_id in [*ENTITY_IDS[:-3], ENTITY_IDS[-1], 1000]
    }
    entities[27] = entities[24]
    invalid_vectors = [
        None,
        [],
        _random_array(rng, 99),
        _random_array(rng, 101),
        *([x, *_random_array(rng, 99)] for x in (None, math.nan, -math.inf)),
    ]
    for n, vector in enumerate(invalid_vectors):
        entities[60 + 3 * n][0] = entities[120 + 3 * n][1] = vector
    relations = {
        r: [
            _random_array(rng),
            _random_array(rng),
            _random_array(rng),
            _random_array(rng, 10_000),
        ]
        for r in [*RELATION_IDS, 14, 15]
    }
    relations[13] = relations[3]
    relations[2][1] = [0.0] * 100
    relations[8][1], relations[0][2], relations[14][3], relations[15][0] = (
        None,
        _random_array(rng, 7),
        _random_array(rng),
        None,
    )
    return {
        "entity_params": [(key, *arrays) for key, arrays in entities.items()],
        "relation_params": [(key, *arrays) for key, arrays in relations.items()],
    }


def _generate_bundles(rng):
    def random_vector_line(separator=" "):
        return separator.join(f"{x:.12e}" for x in _random_array(rng))

    tied_vector = random_vector_line()
    bad_vectors = [
        None,
        "",
        "nan " + random_vector_line(),
        "1e999 " * 100,
        ".5 " * 100,
        "1f " * 100,
        random_vector_line() + "\r",
    ]
    bad_entries = ["a b 3", None, "", "x\t-1", "7", "y\t4\r"]
    test_lines = [
        f"{h} {t} {r}" for h, t in ((0, 8), (9, 0), (1, 8), (9, 50)) for r in range(5)
    ]
    lines_by_file = {
        (1, "entity2id.txt"): ["3", "e0\t0", "e3 1", " new\t 002 "],
        (1, "relation2id.txt"): ["2", "r0\t0", "fresh\t1"],
        (1, "triple2id.txt"): ["3", "0 1 0", "2\t1 1", "2 1 1"],
        (2, "entity2id.txt"): [
            "new\t0",
            "e3\t1",
            "other\t1",
            "new\t2",
            "far\t99",
            *bad_entries,
        ],
        (2, "relation2id.txt"): ["5", "fresh\t0"],
        (2, "triple2id.txt"): [
            "0 1 0",
            "2 99 0",
            "0 5 0",
            "0 1 1",
            "0 1",
            "-1 0 0",
            "1" * 19 + " 0 0",
            None,
            "0 1\n0",
        ],
        (3, "ent_embeddings.txt"): [
            random_vector_line(),
            *bad_vectors,
            f" {random_vector_line(chr(9))} ",
            random_vector_line(),
            "+1. " * 100,
        ],
        (3, "rel_embeddings.txt"): [random_vector_line(), tied_vector, "", tied_vector],
        (3, "test2id.txt"): [*test_lines, "3", None],
        (-4, "test2id.txt"): ["0 0 0"],
        (5, "triple2id.txt"): ["1", "0 0 0"],
        (5, "notes.txt"): ["1 2 3"],
    }
    rows = [
        (*file_key, n + 1, line)
        for file_key, lines in lines_by_file.items()
        for n, line in enumerate(lines)
    ]
    return [*rows, (3, "ent_embeddings.txt", 51, random_vector_line())]
