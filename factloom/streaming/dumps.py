"""Streaming jobs that process incoming dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from factloom.functions.measures import full_hour
from factloom.jobs.corpus import write_corpus
from factloom.operators.dictionaries import (
    PER_LANGUAGE,
    Dictionaries,
    count_entries,
    extract_mentions,
    assign_next_ids,
)
from factloom.operators.namespaces import drop_lines_with_namespace
from factloom.operators.statements import (
    MALFORMED,
    SKIPPED,
    STATEMENT,
    parse_unindented_statements,
    has_status,
    parse_lines,
    with_malformed_reason,
)
from factloom.operators.terms import is_link, links
from factloom.operators.training_set import TRIPLE
from factloom.session import run_concurrently, ensure_min_partitions
from factloom.sources.dumps import sort_out
from factloom.storage.scratch import materialize
from factloom.storage.versions import run_once
from factloom.streaming.runner import StreamJob
from factloom.streaming.sinks import BatchTable

# A batch is considered small when the ratio of dictionary entries to batch statements exceeds this value.
SMALL_BATCH = 4

_LOAD_COUNTS = ("statements", "links", "malformed", "skipped")
_LINK_KEY = ("lang", "s", "p", "o")


def _merge_load_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name", "hour").agg(
        *[F.sum(name).alias(name) for name in _LOAD_COUNTS]
    )


def _merge_links(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_LINK_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )


def _get_max_id_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*PER_LANGUAGE, "kind").agg(
        max_by("name", "id").alias("name"), F.max("id").alias("id")
    )


class IngestStatements(StreamJob):
    """Stores parsed ``statements`` and ``malformed`` lines. The result holds line counts per file and hour."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.statements = BatchTable(
            spark, f"{output}/statements", split_by=["lang", "dataset"]
        )
        self.malformed = BatchTable(spark, f"{output}/malformed")
        self.counts = BatchTable(
            spark, f"{output}/load_counts", merge=_merge_load_counts, summary=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(ensure_min_partitions(batch_df, "line_id")).persist()
        conditions = (
            has_status(STATEMENT),
            has_status(STATEMENT) & is_link(),
            has_status(MALFORMED),
            has_status(SKIPPED),
        )
        indicators = [
            condition.cast("long").alias(name)
            for name, condition in zip(_LOAD_COUNTS, conditions)
        ]
        hour = full_hour("fetched_at").alias("hour")
        try:
            run_concurrently(
                self.spark,
                lambda: self.statements.add(
                    parsed.filter(has_status(STATEMENT)).drop(
                        "line", "status", "flush"
                    ),
                    batch_id,
                ),
                lambda: self.malformed.add(
                    with_malformed_reason(parsed.filter(has_status(MALFORMED))),
                    batch_id,
                ),
                lambda: self.counts.add(
                    parsed.select("file_name", hour, *indicators), batch_id
                ),
            )
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        return self.counts.read()


class FilterCorpus(StreamJob):
    """Appends lines that don't mention ``namespace`` to ``output/corpus``, as one folder of bzip2 text per batch.

    The result is a table of the same lines with their ``line_id`` and ``lang``.
    """

    def __init__(self, spark: SparkSession, output: str, namespace: str):
        super().__init__(spark, output)
        self.namespace = namespace
        self.lines = BatchTable(spark, f"{output}/lines")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_text(folder: str) -> None:
            write_corpus(
                ensure_min_partitions(batch_df, "line_id"), self.namespace, folder
            )

        run_concurrently(
            self.spark,
            lambda: run_once(
                self.spark, f"{self.output}/corpus/batch={batch_id}", write_text
            ),
            lambda: self.lines.add(
                drop_lines_with_namespace(batch_df, self.namespace).select(
                    "line_id", "lang", "line"
                ),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.lines.read()


class EncodeDump(StreamJob):
    """Dictionary-encodes links as ID triples. Each new name is permanently assigned its language's next ID."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.dictionary = BatchTable(spark, f"{output}/dictionary", compact=True)
        self.last_entries = BatchTable(
            spark, f"{output}/last_entries", merge=_get_max_id_entries, summary=True
        )
        self.triples = BatchTable(spark, f"{output}/triples", split_by=PER_LANGUAGE)
        self.malformed = BatchTable(spark, f"{output}/malformed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        statements, malformed = sort_out(
            ensure_min_partitions(batch_df, "line_id"), literals=False, flush_only=True
        )
        names, _ = run_concurrently(
            self.spark,
            lambda: self._look_up(statements),
            lambda: self.malformed.add(malformed, batch_id),
        )
        dictionaries = Dictionaries.from_entries(
            self._entries(names, batch_id), PER_LANGUAGE
        )
        self.triples.add(
            dictionaries.encode(links(statements)).select(
                "line_id", "dataset", *_LINK_KEY, *TRIPLE
            ),
            batch_id,
        )

    def _look_up(self, statements: DataFrame) -> DataFrame:
        """Look up the ``id`` of each distinct name in ``statements`` (null if new) in one dictionary scan."""
        names = extract_mentions(statements, PER_LANGUAGE).distinct()
        if not self.dictionary.exists():
            return materialize(names.withColumn("id", lit(None).cast("long")))
        existing_entries = self.dictionary.read()
        if existing_entries.count() > SMALL_BATCH * statements.count():
            # Prefilter with a semi join so Spark can broadcast the names and avoid shuffling the dictionary.
            names = materialize(names)
            existing_entries = materialize(
                existing_entries.join(names, names.columns, "left_semi")
            )
        return materialize(names.join(existing_entries, names.columns, "left"))

    def _entries(self, names: DataFrame, batch_id: int) -> DataFrame:
        """Return dictionary entries for the looked-up names, assigning and committing new IDs before use."""
        entries = names.filter(col("id").isNotNull())
        if not self.dictionary.has(batch_id):
            max_id_entries = (
                self.last_entries.read() if self.dictionary.exists() else None
            )
            new_entries = assign_next_ids(
                names.filter(col("id").isNull()), max_id_entries
            )
            self.dictionary.add(new_entries, batch_id)
            entries = entries.unionByName(new_entries)
        self.last_entries.add(entries, batch_id)
        return entries

    def result(self) -> DataFrame:
        sizes = materialize(count_entries(self.dictionary.read(), PER_LANGUAGE))
        return (
            self.triples.read()
            .join(sizes, "lang")
            .select("line_id", *_LINK_KEY, *TRIPLE, "entities", "relations")
        )


class UpsertLinks(StreamJob):
    """Upserts distinct links per language, tracking occurrence counts (``copies``) and first and last fetch times."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.links = BatchTable(
            spark, f"{output}/links", merge=_merge_links, compact=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fetched_at = col("fetched_at")
        occurrences = links(
            parse_unindented_statements(ensure_min_partitions(batch_df, "line_id"))
        ).select(
            *_LINK_KEY,
            lit(1).alias("copies"),
            fetched_at.alias("first_fetched"),
            fetched_at.alias("last_fetched"),
        )
        self.links.add(occurrences, batch_id)

    def result(self) -> DataFrame:
        return self.links.read()
