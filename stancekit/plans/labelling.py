"""Jobs over single labellers' votes: who labels carefully, and the labels to train on.

Each function takes the Spark session and the folder holding the input
tables as Parquet and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancekit.operators import votes
from stancekit.plans.workspace import Workspace
from stancekit.sources.files import new_version, settled


def labeller_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labeller and target: usable votes and agreement with other labellers, next to chance."""
    return votes.labeller_quality(Workspace(spark, tables_dir).table("label_votes"))


def consensus_labels(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One label per comment and target from all votes; also written as a label table, ready for training.

    The table goes to a new version below ``out_path``, which readers of its newest version then take.
    """
    ws = Workspace(spark, tables_dir)
    labels = settled(votes.consensus_labels(ws.table("label_votes")))
    votes.as_label_table(labels).write.parquet(new_version(out_path or ws.path("consensus-labels")))
    return labels
