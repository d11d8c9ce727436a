"""Expected visits in an absorbing Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import total
from readerpulse.sources.workspace import materialize

NEGLIGIBLE_PROBABILITY = 1e-14


def expected_visits(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the expected ``visits`` to each reachable ``target`` for a walk from ``source``.

    ``states`` lists each transient ``state``, and ``transitions`` gives the transition
    probability, ``chance``, from ``source`` to ``target`` among them. Every walk must eventually
    be absorbed. Each pass doubles the walk length, tracking cumulative visits and the probability
    of being unabsorbed at the target, ``ongoing``, until that probability is negligible.
    """
    columns = ("source", "target", "visits", "ongoing")
    initial_visits = states.select("state", "state", F.lit(1.0), F.lit(0.0)).toDF(
        *columns
    )
    walks = initial_visits.union(
        transitions.select("source", "target", F.lit(0.0), "chance")
    )
    while walks.agg(total("ongoing")).first()[0] > NEGLIGIBLE_PROBABILITY:
        n_step_probs = (
            walks.where(F.col("ongoing") > 0)
            .drop("visits")
            .toDF("target", "end", "leap")
        )
        extended_walks = walks.join(n_step_probs, "target").select(
            "source", "end", *(F.col(name) * F.col("leap") for name in columns[2:])
        )
        terms = walks.withColumn("ongoing", F.lit(0.0)).union(extended_walks)
        summed = terms.groupBy(*columns[:2]).sum(*columns[2:])
        walks = materialize(summed.toDF(*columns))
    return walks.where(F.col("visits") > 0).drop("ongoing")
