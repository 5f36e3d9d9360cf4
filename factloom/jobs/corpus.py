"""Jobs that build a single filtered multilingual corpus and its dictionaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factloom.jobs.encoding import write_dictionaries
from factloom.operators.dictionaries import Dictionaries, build_dictionaries
from factloom.operators.namespaces import drop_lines_with_namespace
from factloom.operators.statements import statements
from factloom.operators.terms import is_link
from factloom.sources.dumps import read_lines
from factloom.sources.text import write_fields

COMPRESSION = "bzip2"


def write_corpus(lines: DataFrame, namespace: str, output: str) -> DataFrame:
    """Write the lines that don't contain ``namespace`` to ``output`` as compressed text, and return them."""
    filtered_lines = drop_lines_with_namespace(lines, namespace)
    write_fields(filtered_lines, ["line"], output, compression=COMPRESSION)
    return filtered_lines


def filter_files(
    spark: SparkSession, paths: Sequence[str], namespace: str, output: str
) -> DataFrame:
    """Run ``write_corpus`` on plain or compressed files. Use a glob like ``*/URIs*.bz2`` for numbered part files."""
    return write_corpus(read_lines(spark, paths), namespace, output)


def index_corpus(lines: DataFrame, output: str) -> Dictionaries:
    """Build cross-language entity and relation dictionaries from a corpus's links and write them as compressed text."""
    dictionaries = build_dictionaries(
        statements(lines, literals=False).filter(is_link()), by=()
    )
    write_dictionaries(dictionaries, output, COMPRESSION)
    return dictionaries
