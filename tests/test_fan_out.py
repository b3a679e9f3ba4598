from rill.session import run_dir
from rill.streaming.fan_out import delivered, fan_out_writer


def test_replayed_batch_is_delivered_once(spark):
    folder = run_dir(spark, "fan-out-test")
    write = fan_out_writer(f"{folder}/text", "counts", topic_folder=f"{folder}/topics", console=False)
    batch = spark.createDataFrame([('{"time":1,"package":"p","success":1,"failure":0}',), ("",)], "value string")
    # What an attempt leaves behind that died before its commit.
    for path, fmt in ((f"{folder}/text", "text"), (f"{folder}/topics/counts", "json")):
        batch.limit(1).write.format(fmt).save(f"{path}/lines/batch=0/attempt=dead")
    write(batch, 0)
    write(batch, 0)  # the same micro-batch again, as after a restart
    write(batch, 1)
    assert delivered(spark, f"{folder}/text").count() == 4
    assert delivered(spark, f"{folder}/topics/counts", "json").count() == 4
