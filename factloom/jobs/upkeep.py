"""Incremental updates to stored triples, dictionaries and training sets. Interrupted jobs are safe to rerun."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, every

from factloom.operators import releases
from factloom.operators.dictionaries import (
    PER_LANGUAGE,
    Dictionaries,
    build_new_entries,
)
from factloom.operators.training_set import TRIPLE
from factloom.session import run_concurrently
from factloom.sources import bundles
from factloom.sources.dumps import load_statements
from factloom.storage.scratch import materialize
from factloom.storage.versions import VersionedTable, write_rejects


def merge_release(
    store: VersionedTable, lines: DataFrame, release: str, quarantine: str
) -> DataFrame:
    """Upsert a dump into the triple store, unless it is already at ``release``, and return the store's contents.

    Malformed lines are written to the ``quarantine`` table, partitioned by release.
    """
    if store.notes().get("release") != release:
        statements = load_statements(
            lines, f"{quarantine}/release={quote(release, safe='')}"
        )
        store.replace(releases.upsert(store.read(), statements), release=release)
    return store.read()


def extend_dictionary(
    table: VersionedTable, names: DataFrame, by: Sequence[str] = PER_LANGUAGE
) -> DataFrame:
    """Append missing ``kind, name`` rows to a stored dictionary and return all entries. ``names`` must be distinct."""
    table.append(build_new_entries(names, table.read() if table.exists() else None, by))
    return table.read()


def merge_bundles(
    lines: DataFrame,
    dictionary: VersionedTable,
    triples: VersionedTable,
    rejects_path: str,
) -> DataFrame:
    """Merge bundle training files into a stored training set, matching entities and relations by name.

    ``dictionary`` holds ``kind, name, id`` rows and ``triples`` holds valid ``h, r, t`` rows. Lines of
    ``triple2id.txt`` that cannot be decoded are written to the table at ``rejects_path``. Returns every distinct fact
    decoded to names, with the number of ``bundles`` containing it and whether it was ``inserted``.
    """
    bundle_entries = materialize(bundles.get_latest_names_by_id(lines))
    global_entries = extend_dictionary(
        dictionary, bundle_entries.select("kind", "name").distinct(), by=()
    )
    # Decode to global ids instead of names to remap the triples without shuffling any strings.
    id_mapping = bundle_entries.join(
        global_entries.withColumnRenamed("id", "main_id"), ["kind", "name"]
    )
    id_lookup = Dictionaries.from_entries(
        id_mapping.select("bundle_id", "kind", "id", col("main_id").alias("name")),
        by=["bundle_id"],
    )
    triple_lines = lines.filter(
        (col("file_name") == bundles.TRIPLE_FILES["train"]) & ~bundles.is_header()
    )
    remapped = id_lookup.decode(bundles.parse_triples(triple_lines)).dropna()
    remapped = materialize(
        remapped.selectExpr(
            "head AS h", "relation AS r", "tail AS t", "bundle_id", "line_no"
        )
    )

    all_triples = remapped.drop("line_no").unionByName(
        triples.read(), allowMissingColumns=True
    )
    facts = all_triples.groupBy(*TRIPLE).agg(
        count_distinct("bundle_id").alias("bundles"),
        every(col("bundle_id").isNotNull()).alias("inserted"),
    )
    facts = materialize(facts)
    rejected_lines = triple_lines.join(remapped, ["bundle_id", "line_no"], "left_anti")
    rejects_partition = f"{rejects_path}/into_version={triples.version()}"
    name_lookup, *_ = run_concurrently(
        lines.sparkSession,
        lambda: Dictionaries.from_entries(global_entries),
        lambda: triples.append(facts.filter("inserted").select(*TRIPLE)),
        lambda: write_rejects(rejected_lines, rejects_partition),
    )
    return name_lookup.decode(facts).select(
        "head", "relation", "tail", "bundles", "inserted"
    )
