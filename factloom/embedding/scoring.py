"""Score triples and pairs using saved parameters."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from factloom.embedding.arrays import to_matrix
from factloom.embedding.models import Model, PackedLayout, get_distinct_parameters
from factloom.embedding.objective import MARGIN
from factloom.embedding.parameters import Parameters
from factloom.embedding.tiles import AdaptiveBroadcastTable
from factloom.operators.dictionaries import ENTITY, RELATION


class Scorer:
    """Scores ``h, r, t`` triples with one or more named models, sharing the embedding joins between them.

    A model's score is null if any array it needs for the triple is missing or invalid.
    """

    def __init__(self, parameters: Parameters, models: Mapping[str, Model]):
        self.models = dict(models)
        self.by = list(parameters.by)
        specs = get_distinct_parameters(models.values())
        optional = [
            spec
            for spec in specs
            if any(spec not in model.parameters for model in models.values())
        ]
        selected_params = parameters.only(specs)
        self.entity_packing = PackedLayout(specs, ENTITY)
        self.relation_packing = PackedLayout(specs, RELATION)
        self.entities = selected_params.packed(ENTITY, optional)
        self.relation_table = selected_params.packed(
            RELATION, optional
        ).withColumnRenamed("id", "r")
        self.relations = AdaptiveBroadcastTable(
            self.relation_table, self.relation_packing.width
        )

    def with_vectors(self, triples_df: DataFrame) -> DataFrame:
        """Join the packed head and tail embeddings as ``h_vals`` and ``t_vals``, dropping unmatched triples."""
        for entity_col in ("h", "t"):
            triples_df = triples_df.join(
                self.entities.toDF(*self.by, entity_col, f"{entity_col}_vals"),
                [*self.by, entity_col],
            )
        return triples_df

    def add_scores(self, vectors_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score the output of ``with_vectors``, returning ``keep_cols`` and one score column per model."""
        models = self.models
        entity_layout = self.entity_packing
        relation_layout = self.relation_packing

        def score_relation(triples: pa.Table, relation: pa.Table) -> pa.Table:
            head, tail = (
                entity_layout.unpack(to_matrix(triples[col], entity_layout.width))
                for col in ("h_vals", "t_vals")
            )
            arrays = relation_layout.unpack(
                to_matrix(relation["vals"], relation_layout.width)[0]
            )
            for name, model in models.items():
                triples = triples.append_column(
                    name, pa.array(model.score(head, arrays, tail), from_pandas=True)
                )
            return triples

        schema = StructType(
            [
                *vectors_df.select(*keep_cols).schema,
                *[StructField(name, DoubleType()) for name in models],
            ]
        )
        return self.relations.meet(
            vectors_df, [*self.by, "r"], score_relation, schema, 2 * entity_layout.width
        )

    def score(self, triples_df: DataFrame) -> DataFrame:
        """Add one score column per model to ``triples_df``, named after the model."""
        return self.add_scores(self.with_vectors(triples_df), triples_df.columns)

    def hinge(
        self, pairs_df: DataFrame, key_cols: Sequence[str], margin: float = MARGIN
    ) -> DataFrame:
        """Compute the hinge loss ``max(0, positive - negative + margin)`` for each pair and model.

        ``key_cols`` identifies a pair. The loss is null unless the model can score both triples.
        """
        signed_triples = array(
            struct("h", "t", lit(1.0).alias("sign")),
            struct(
                F.col("nh").alias("h"), F.col("nt").alias("t"), lit(-1.0).alias("sign")
            ),
        )
        scored_df = self.score(pairs_df.select(*key_cols, "r", inline(signed_triples)))

        def build_loss_column(model_name: str) -> Column:
            difference = F.sum(F.col("sign") * F.col(model_name))
            return when(
                count(model_name) == 2, greatest(difference + margin, lit(0.0))
            ).alias(model_name)

        return scored_df.groupBy(*key_cols).agg(*map(build_loss_column, self.models))


def losses_by_batch(
    pairs_df: DataFrame, scorer: Scorer, margin: float = MARGIN
) -> DataFrame:
    """Aggregate logged pairs by ``model`` and ``batch_no`` into a count of scored ``pairs`` and total ``loss``."""
    losses_df = scorer.hinge(pairs_df, ["pair_id", "batch_no"], margin)
    all_batches_df = losses_df.unionByName(
        pairs_df.select("batch_no"), allowMissingColumns=True
    )
    summaries = [
        struct(
            lit(name).alias("model"),
            count(name).alias("pairs"),
            coalesce(F.sum(name), lit(0.0)).alias("loss"),
        )
        for name in scorer.models
    ]
    per_batch_df = all_batches_df.groupBy("batch_no").agg(
        array(*summaries).alias("models")
    )
    return per_batch_df.select("batch_no", inline("models")).select(
        "model", "batch_no", "pairs", "loss"
    )
