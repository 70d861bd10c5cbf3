"""Classifiers on labelled documents that they did not learn from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from windowmart.llm import jobs


def area_under_curve(rows: list) -> float:
    """Chance that a row of label 1 scores above one of label 0; ties count half."""
    scores = {y: [r.score for r in rows if r.y == y] for y in (0, 1)}
    wins = sum((a > b) + (a == b) / 2 for a in scores[1] for b in scores[0])
    return wins / (len(scores[0]) * len(scores[1]))


@pytest.mark.parametrize("job,label,least", [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.9)])
def test_held_out_documents_are_told_apart(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("y"))
    rows = job(spark, folder).where("held_out").join(labels.where("y is not null"), "doc_id").collect()
    assert area_under_curve(rows) > least
    assert all(0 <= r.score <= 1 for r in rows)
    right = sum(r.predicted == r.y for r in rows) / len(rows)
    assert right > 0.85
