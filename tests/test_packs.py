"""Tests that small groups are packed into shared tasks and the largest are scheduled first."""

from pyspark import TaskContext

from placewords.operators.shards import ShardedCorpus


def test_large_groups_are_scheduled_first_in_dedicated_tasks(spark):
    sizes = {-7: 3000, 2**40: 4500, 11: 2600} | {20 + n: 5 for n in range(200)}
    documents = spark.createDataFrame(
        list(sizes.items()), "cell_id long, n long"
    ).selectExpr(
        "cell_id",
        "explode(sequence(1, n)) AS doc_id",
        "array_repeat('a', 100) AS terms",
    )

    def report_partition(pack):
        partition_id = TaskContext.get().partitionId()
        return (
            (key, {"task": [partition_id], "n_docs": [docs.num_rows]})
            for key, docs, _ in pack
        )

    corpus = ShardedCorpus.of(documents, "cell_id")
    rows = corpus.apply_to_packs(
        corpus.groups, report_partition, "task int, n_docs bigint"
    ).collect()
    assert sorted((row.cell_id, row.n_docs) for row in rows) == sorted(sizes.items())
    first_tasks = sorted((row.task, row.cell_id) for row in rows if row.task < 3)
    assert first_tasks == [(0, 2**40), (1, -7), (2, 11)]
