"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, run as a metric-space join.

1. Group documents with identical shingle sets into equivalence classes, each represented by its smallest ``doc_id``.
2. Prune sets that provably have no match, and assign the rest to nearby pivots (``shingles``).
3. Recursively partition each region into Voronoi cells with boundary windows, then compare pairs (``regions``).

Shingles are compared by 64-bit hashes. A text that is null or has no words has an empty set and matches nothing.
Rows without a ``doc_id`` are ignored, duplicate ids are resolved by ``deduplicate_by_key``, and only the
``doc_id`` and ``text`` columns affect matching.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from factloom.llm import shingles
from factloom.llm.corpus import broadcast_if_small, deduplicate_by_key
from factloom.llm.regions import RegionJoin
from factloom.operators.components import find_connected_components
from factloom.session import apply_defaults
from factloom.storage.scratch import materialize, materialize_steps


def _with_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    roots = broadcast_if_small(
        find_connected_components(links).toDF("class_id", "root")
    )
    return classes.join(roots, "class_id", "left").withColumn(
        "component_id", coalesce("root", "class_id")
    )


def _count_links_per_member(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(class_id, n_links)``. A document links to the rest of its class and all members of linked classes."""
    class_sizes = materialize(classes.groupBy("class_id").count())
    symmetric_links = (
        links.select("a", "b").union(links.select("b", "a")).toDF("class_id", "other")
    )
    neighbours = symmetric_links.join(
        class_sizes.toDF("other", "count"), "other"
    ).select("class_id", "count")
    return materialize(
        neighbours.union(class_sizes)
        .groupBy("class_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``capacity`` is the approximate number of shingles one task joins at a time. It does not affect results.
    """

    words: int = 5
    threshold: float = 0.8
    capacity: int = 500_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word or more, and the threshold must be above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component by its smallest id."""
        return self._components(deduplicate_by_key(docs))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each connected component, with all its columns."""
        docs = deduplicate_by_key(docs)
        duplicates = broadcast_if_small(
            self._components(docs).filter("doc_id != component_id").select("doc_id")
        )
        return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the equivalence classes ``(doc_id, n_shingles, class_id)`` and all links ``(a, b)`` between them.

        A cluster of near duplicates has quadratically many links; ``components`` skips most of them.
        """
        docs = deduplicate_by_key(docs)
        classes = self._classes(docs)
        return classes, self._links(docs, classes, spanning=False)

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the columns of ``components`` plus ``n_links``, the number of other documents each one links to.

        Exact duplicates are counted without being paired, but all links between classes are computed, as in ``pairs``.
        """

        def compute() -> DataFrame:
            classes, links = self.pairs(docs)
            with_counts = _with_components(classes, links).join(
                _count_links_per_member(classes, links), "class_id"
            )
            return with_counts.select("doc_id", "n_shingles", "component_id", "n_links")

        return materialize_steps(docs.sparkSession, compute)

    def _components(self, docs: DataFrame) -> DataFrame:
        def compute() -> DataFrame:
            classes = self._classes(docs)
            assignments = _with_components(
                classes, self._links(docs, classes, spanning=True)
            )
            return assignments.select("doc_id", "n_shingles", "component_id")

        return materialize_steps(docs.sparkSession, compute)

    def _classes(self, docs: DataFrame) -> DataFrame:
        def compute() -> DataFrame:
            digests = materialize(shingles.compute_set_digests(docs, self.words))
            groups = digests.filter("n_shingles > 0").groupBy("digest")
            min_ids = materialize(
                groups.agg(
                    F.min("doc_id").alias("first"), count("*").alias("n")
                ).filter("n > 1")
            )
            assignments = digests.join(min_ids, "digest", "left")
            return assignments.select(
                "doc_id", "n_shingles", coalesce("first", "doc_id").alias("class_id")
            )

        return materialize_steps(apply_defaults(docs.sparkSession), compute)

    def _candidates(
        self, docs: DataFrame, classes: DataFrame, threshold: Fraction
    ) -> DataFrame:
        """Return the class representatives, excluding those with too many unshared shingles to meet the threshold."""
        duplicates = broadcast_if_small(
            classes.filter("doc_id != class_id").select("doc_id")
        )
        representatives = classes.filter("doc_id = class_id and n_shingles > 0")
        total = representatives.agg(F.sum("n_shingles")).first()[0] or 0
        private = shingles.count_private_shingles(
            docs.join(duplicates, "doc_id", "anti"), self.words, threshold, total
        )
        set_size = col("n_shingles")
        is_candidate = shingles.meets_ratio(
            set_size - coalesce("n_private", lit(0)), set_size, threshold
        )
        doc_ids = materialize(
            representatives.join(private, "doc_id", "left")
            .filter(is_candidate)
            .select("doc_id")
        )
        return docs.join(broadcast_if_small(doc_ids), "doc_id", "semi")

    def _links(self, docs: DataFrame, classes: DataFrame, spanning: bool) -> DataFrame:
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)

        def compute() -> DataFrame:
            sets = materialize(
                shingles.extract_shingle_sets(
                    self._candidates(docs, classes, threshold), self.words
                )
            )
            shared_sets = materialize(shingles.filter_shared_shingles(sets, threshold))
            members = shared_sets.join(
                shingles.assign_candidate_pivots(shared_sets, threshold), "id"
            ).select(
                col("pivot").alias("region"),
                *shared_sets.columns,
                col("boundary").cast("long").alias("marks"),
            )
            return (
                RegionJoin(threshold, spanning, self.capacity)
                .links(members)
                .filter("a != b")
                .distinct()
            )

        return materialize_steps(docs.sparkSession, compute)
