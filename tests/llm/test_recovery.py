"""Jobs must return the same rows after executors lose cached blocks and shuffle output."""

import pytest
from pyspark.sql import SparkSession

from adloom.llm import jobs
from tests.support import assert_same_rows, collect_tuples


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all cached blocks and the shuffle output of every second map task."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()
    tracker = spark_env.mapOutputTracker()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)
    shuffles = tracker.shuffleStatuses().iterator()
    while shuffles.hasNext():
        status = shuffles.next()._2()
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager.shuffleServerId())
    tracker.incrementEpoch()


def test_executor_loss_reruns_half_of_map_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    shuffled = (
        spark.range(100, numPartitions=4)
        .mapInArrow(count_task_runs, "id bigint")
        .repartition(3, "id")
    )
    collect_tuples(shuffled)
    simulate_executor_loss(spark)
    assert len(collect_tuples(shuffled)) == 100 and task_runs.value == 6


@pytest.mark.parametrize(
    "job",
    [
        jobs.dedup_lines,
        jobs.dedup_passages,
        jobs.nearest_embeddings,
        jobs.group_near_duplicates,
        jobs.classify_quality,
        jobs.export_token_ids,
        jobs.plan_source_mix,
        jobs.judge_by_rules,
        jobs.encode_and_decode,
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, many_partitions, small_dir, job
):
    result = job(spark, small_dir)
    before = [(repr(row),) for row in collect_tuples(result)]
    simulate_executor_loss(spark)
    assert before
    assert_same_rows([(repr(row),) for row in collect_tuples(result)], before)
