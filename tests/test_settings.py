from playtrace.settings import MB, cluster_settings


def test_partitions_follow_the_input_size():
    small = cluster_settings(10 * MB, total_cores=8)
    large = cluster_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * MB)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
