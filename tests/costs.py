"""Capture Spark stage metrics for a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with the metrics of the block's stages."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if context.statusTracker().getStageInfo(stage_id)
    }
    stages += map(jvm_context.statusStore().lastStageAttempt, stage_ids)
    assert stages
