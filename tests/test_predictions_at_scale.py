"""Tests that category prediction keeps task sizes bounded as its input grows."""

from citeplate.citations import predictions
from citeplate.session import session_settings
from citeplate.workspace import materialize
from tests.costs import stages_of


def test_votes_are_distributed_across_tasks_despite_too_few_shuffle_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "citeplate.operators.sizing.NARROW_BYTES_PER_TASK", 64 * 1024, raising=False
    )
    patents = materialize(
        spark.range(20_000).selectExpr(
            "id AS ipatent", "string(id % 2) AS cat", "'0' AS assignee"
        )
    )
    citations = materialize(
        spark.range(20_000).selectExpr(
            "id AS citing", "explode(array(id + 2, id + 4)) AS cited"
        )
    )
    settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }

    with session_settings(spark, settings), stages_of(spark) as stages:
        assert (
            predictions.predict_categories(patents, citations)
            .filter("true_cat = predicted_cat")
            .count()
            == 4_000
        )
    assert (
        max(
            stage.shuffleReadRecords() / stage.numTasks()
            for stage in stages
            if stage.numTasks()
        )
        < 25_000
    )
