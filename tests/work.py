"""Test helper for counting Spark tasks per stage."""

from contextlib import contextmanager

from pyspark import TaskContext


@contextmanager
def task_counts(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc, counts = spark.sparkContext, []

    def run_marker_stage():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    start_stage_id = run_marker_stage()
    yield counts
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, run_marker_stage())
    )
    counts.extend(stage.numTasks for stage in stages if stage)
