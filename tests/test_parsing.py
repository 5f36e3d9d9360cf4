import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.operators import terms
from factloom.operators.statements import (
    TRIPLE_COLUMNS,
    get_malformed_lines,
    parse_lines,
    statements,
)
from factloom.plans import dumps, store
from tests.compare import collect_rows
from tests.odd_tables import MALFORMED, SKIPPED, STATEMENTS


def create_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "n int, line string")


def test_parse_lines_returns_status_and_triple(spark):
    expected = {line: ("statement", *triple) for line, triple in STATEMENTS.items()}
    expected |= {line: ("skipped", *[None] * 7) for line in SKIPPED}
    expected |= {line: ("malformed", *[None] * 7) for line in MALFORMED}
    parsed_df = parse_lines(create_lines_df(spark, expected)).select(
        "line", "status", *TRIPLE_COLUMNS
    )
    assert {row[0]: row[1:] for row in collect_rows(parsed_df)} == expected


def test_malformed_lines_report_first_syntax_error(spark):
    # Synthetic malformed lines, each mapped to a substring of the expected reason.
    expected_reasons = {
        "x <p> <b> .": "subject",
        "<a> p <b> .": "predicate",
        '<a> <p> "cut': "object is",
        "<a> <p> <b>": "no dot",
        "<a> <p> <b> . x": "after the final dot",
        "<a> <p>\n<b> .": "line break",
    }
    actual_reasons = {
        row.line: row.reason
        for row in get_malformed_lines(
            create_lines_df(spark, expected_reasons)
        ).collect()
    }
    assert all(
        substring in actual_reasons[line]
        for line, substring in expected_reasons.items()
    )


def escape_character(character, style):
    escapes = {'"': r"\"", "\\": r"\\", "\n": r"\n", "\r": r"\r"}
    if style == "plain":
        return escapes.get(character, character)
    return (
        rf"\u{ord(character):04x}"
        if style == "short" and ord(character) < 0x10000
        else rf"\U{ord(character):08X}"
    )


characters_with_escape_style = st.tuples(
    st.characters(codec="utf-8"), st.sampled_from(["plain", "short", "long"])
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(characters_with_escape_style, max_size=10), min_size=30, max_size=30
    )
)
def test_escaped_literals_round_trip(spark, texts):
    lines = [
        '<a> <p> "{}" .'.format(
            "".join(escape_character(*char_and_style) for char_and_style in text)
        )
        for text in texts
    ]
    decoded = dict(
        collect_rows(statements(create_lines_df(spark, lines)).select("n", "o"))
    )
    assert decoded == {
        n: "".join(character for character, _ in text) for n, text in enumerate(texts)
    }


def test_select_by_term_rules_accepts_custom_rules_and_mapping(spark, odd_dir):
    blank_rule = terms.make_kind_rule("blank")
    selected_df = store.select_by_term_rules(
        spark, odd_dir, blank_rule, blank_rule, lambda s, p, o: [o.value, p, s.kind]
    )
    assert collect_rows(selected_df) == [("b", "p", "blank")] * 2
