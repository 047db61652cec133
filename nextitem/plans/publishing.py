"""Publishing a model only when it does better on purchases that it has not seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextitem.operators import policy, values
from nextitem.sources.model_csv import export_model
from nextitem.workspace import materialize


def publish_best(models: dict[str, DataFrame], later_pairs: DataFrame, rewards: DataFrame, path: str, top: int = 3) -> DataFrame:
    """``(model, hits, hit_reward, published)``; writes the model with the highest ``hit_reward`` to ``path``.

    ``later_pairs`` are counts of item pairs. A pair hits if a model has its consequent among the
    antecedent's ``top`` actions, and then earns the consequent's reward each time. Ties go to the
    model named first, so a stored model named first stays unless another is better. The model
    file at ``path`` is replaced when the new one is complete; a failed write changes nothing.
    """
    by_item = rewards.select(F.col("state").alias("consequent"), F.col("reward").cast("double").alias("_reward"))
    earned = F.col("frequency") * F.coalesce("_reward", F.lit(values.DEFAULT_REWARD))
    tested = materialize(later_pairs.join(by_item, "consequent", "left").withColumn("earned", earned), "later-pairs")
    models = {name: materialize(model, "candidate-model") for name, model in models.items()}
    scores = []
    for name, model in models.items():
        offered = policy.rank_actions(model, top).select(F.col("premise").alias("antecedent"), F.col("conclusion").alias("consequent"))
        scores.append(tested.join(offered, ["antecedent", "consequent"], "left_semi").agg(
            F.lit(name).alias("model"), F.coalesce(F.sum("frequency"), F.lit(0)).alias("hits"), F.coalesce(F.sum("earned"), F.lit(0.0)).alias("hit_reward"),
        ))
    table = materialize(reduce(DataFrame.unionByName, scores), "model-scores")
    reward_of = {row["model"]: row["hit_reward"] for row in table.collect()}
    best = max(models, key=reward_of.get)
    export_model(models[best], path)
    return table.withColumn("published", F.col("model") == best)
