from tallyhall.llm.samples import sample_by_hash


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sample_by_hash(
            spark.range(50_000, numPartitions=n), 200, 50_000, "id"
        ).collect()
        for n in (1, 7)
    )
    assert len(single_partition) == 200 and single_partition == multi_partition
    assert sample_by_hash(spark.range(150), 200, 150, "id").count() == 150
